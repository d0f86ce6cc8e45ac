"""Suggest unmatched item names for each concept, based on the rows that already match it.

The *spelling* score detects misspellings by trigram similarity to the concept's keywords. The *context* score
detects synonyms by a unit, description or code that mostly occurs in the concept's rows. Names are compared
with concept keywords, never with each other, and prefix filtering limits the comparisons to pairs that share
one of their rarest trigrams.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from cohortloom.errors import require_columns
from cohortloom.layouts import get_layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack, union_tables, add_constant_columns
from cohortloom.operators.joins import join_details, skew_join
from cohortloom.operators.ranking import get_max_row_per_key, rank_within_group
from cohortloom.workspace import materialize

# The column that describes an item, other than its name. Medications have none.
CONTEXT_COLUMNS = {"vitals": "units", "labs": "test_description", "diagnoses": "code"}

# False positives such as "BMI percentile" share words but not units, so context is weighted higher.
CONTEXT_WEIGHT = 0.6

# Minimum fraction of a word's rows that must match a concept for it to be a keyword, regardless of frequency.
MIN_KEYWORD_PRECISION = 0.8

# Translation table for stripping accents before comparison.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüý"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuy"

_ITEM_KEYS = ["source_table", "item"]


def suggest_terms(
    extracts: Mapping[str, DataFrame], concepts: Concepts, min_evidence: float = 0.55
) -> DataFrame:
    """Return all candidate terms for manual review, ranked within each table and concept.

    ``spelling``, ``context`` and their weighted average ``score`` range from 0 to 1. A name is a candidate if either
    ``spelling`` or ``context`` reaches ``min_evidence``. ``resembles`` is the most similar keyword, and ``n_rows``
    is the number of additional rows that would match if the name were accepted.
    """
    usage = materialize(
        union_tables(
            {
                table: _count_item_usage(df, table, concepts)
                for table, df in extracts.items()
            }
        ),
        "usage",
    )
    unmatched = usage.filter(size(array_compact("concepts")) == 0)
    item_counts = unmatched.groupBy(*_ITEM_KEYS, "listed_by").agg(
        F.sum("n_rows").alias("n_rows")
    )

    spelling_scores = _score_by_spelling(
        usage, item_counts.select(*_ITEM_KEYS), min_evidence
    )
    evidence = spelling_scores.join(
        _score_by_context(usage, unmatched), [*_ITEM_KEYS, "concept"], "full"
    )
    spelling = col("spelling")
    context = col("context")
    has_context = col("source_table").isin(*CONTEXT_COLUMNS)
    candidates = (
        evidence.join(item_counts, _ITEM_KEYS)
        .withColumn("spelling", F.round(zeroifnull(spelling), 4))
        .withColumn(
            "context",
            when(has_context, F.round(zeroifnull("expected_rows") / col("n_rows"), 4)),
        )
        .withColumn(
            "score",
            coalesce(
                CONTEXT_WEIGHT * context + (1 - CONTEXT_WEIGHT) * spelling, spelling
            ),
        )
        .filter(
            (greatest(spelling, context) >= min_evidence)
            & ~array_contains("listed_by", col("concept"))
        )
    )
    order_by = [desc("score"), desc("n_rows"), "item"]
    ranked = rank_within_group(
        candidates, ["source_table", "concept"], order_by, "suggestion_rank"
    )
    evidence_columns = ["score", "spelling", "resembles", "context", "n_rows"]
    return ranked.select(
        "source_table", "concept", "suggestion_rank", "item", *evidence_columns
    )


def _count_item_usage(df: DataFrame, table: str, concepts: Concepts) -> DataFrame:
    """Count rows by ``item``, context (``clue``) and matched ``concepts``, aggregating first to reduce matching work.

    ``listed_by`` holds the concepts that match the item name, even if another column, such as specimen, fails to match.
    """
    concept_names = concepts.names(table)
    item_column = get_layout(table).item_column
    tested_columns = sorted(
        {
            item_column,
            *(
                column
                for source, column in concepts.terms_by_column()
                if source == table
            ),
        }
    )
    require_columns(df, tested_columns, table)
    context = (
        col(CONTEXT_COLUMNS[table])
        if table in CONTEXT_COLUMNS
        else lit(None).cast("string")
    )
    counts = concepts.with_lists(
        df.dropna(subset=[item_column])
        .groupBy(*tested_columns, context.alias("clue"))
        .count(),
        table,
        concept_names,
    )
    item_matches = (
        when(test.passes(item_column), name)
        for name in concept_names
        if (test := concepts.tests(name, table).get(item_column))
    )
    return counts.select(
        col(item_column).alias("item"),
        "clue",
        concepts.hits(concept_names, table).cast("array<string>").alias("concepts"),
        array_compact(array(*item_matches).cast("array<string>")).alias("listed_by"),
        col("count").alias("n_rows"),
    )


def _count_matched_rows(usage: DataFrame, *features: str) -> DataFrame:
    matches = usage.withColumn("concept", explode("concepts")).dropna(
        subset=["concept"]
    )
    return matches.groupBy("source_table", *features, "concept").agg(
        F.sum("n_rows").alias("matched")
    )


def _compute_concept_shares(usage: DataFrame, feature: str) -> DataFrame:
    """Compute the count (``matched``) and fraction (``share``) of rows matching each concept, per ``feature`` value."""
    keys = ["source_table", feature]
    totals = usage.groupBy(*keys).agg(F.sum("n_rows").alias("total"))
    counts = _count_matched_rows(usage, feature).join(totals, keys)
    return counts.select(
        *keys, "concept", "matched", (col("matched") / col("total")).alias("share")
    )


def _score_by_context(usage: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Estimate how many of an item's unmatched rows belong to each concept (``expected_rows``).

    Uses the match rate of rows with the same context, or with the same item name if the context is null.
    """
    context_key = concat(lit("context "), "clue")
    name_key = concat(lit("name "), "item")
    shares = _compute_concept_shares(
        usage.withColumn("sign", explode(array(context_key, name_key))), "sign"
    )
    with_shares = join_details(
        unmatched.withColumn("sign", coalesce(context_key, name_key)),
        shares,
        ["source_table", "sign"],
        "inner",
    )
    return with_shares.groupBy(*_ITEM_KEYS, "concept").agg(
        F.sum(col("share") * col("n_rows")).alias("expected_rows")
    )


def _extract_keywords(usage: DataFrame) -> DataFrame:
    keywords = _compute_concept_shares(_explode_words(usage), "word").filter(
        col("share") >= MIN_KEYWORD_PRECISION
    )
    return keywords.select("source_table", "concept", "word")


def _score_by_spelling(
    usage: DataFrame, items: DataFrame, min_evidence: float
) -> DataFrame:
    """Compute ``spelling``, the highest trigram Dice coefficient between an item's words and a concept's keywords."""
    keywords = materialize(_extract_keywords(usage), "key-words")
    item_words = _explode_words(items)
    all_words = stack(
        [
            add_constant_columns(keywords, is_key=True),
            add_constant_columns(item_words, is_key=False),
        ]
    ).select("source_table", "is_key", "word")
    rarest_trigrams = materialize(
        _select_rarest_trigrams(all_words.distinct(), min_evidence), "rarest-triples"
    )
    join_inputs = rarest_trigrams.filter("NOT is_key"), rarest_trigrams.filter(
        "is_key"
    ).withColumnRenamed("word", "resembles")
    candidate_pairs = skew_join(
        [df.drop("is_key") for df in join_inputs], ["source_table", "triple"], "inner"
    )

    word_trigrams = _trigrams("word")
    keyword_trigrams = _trigrams("resembles")
    dice = (
        2
        * size(array_intersect(word_trigrams, keyword_trigrams))
        / (size(word_trigrams) + size(keyword_trigrams))
    )
    similar_pairs = (
        candidate_pairs.drop("triple")
        .withColumn("spelling", dice)
        .filter(col("spelling") >= min_evidence)
        .distinct()
    )
    word_scores = join_details(
        similar_pairs,
        keywords.withColumnRenamed("word", "resembles"),
        ["source_table", "resembles"],
        "inner",
    )
    item_scores = join_details(
        item_words, word_scores, ["source_table", "word"], "inner"
    ).drop("word")
    return get_max_row_per_key(
        item_scores, [*_ITEM_KEYS, "concept"], ["spelling", "resembles"]
    )


def _explode_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        translate(lower("item"), _ACCENTED, _UNACCENTED), lit(r"\p{L}{3,}"), 0
    )
    return df.withColumn("word", explode(array_distinct(words)))


def _trigrams(word_column: str) -> Column:
    """Return the distinct character trigrams of a word padded with start and end markers."""
    return array_distinct(
        regexp_extract_all(concat(lit("<"), word_column, lit(">")), lit("(?=(...))"), 1)
    )


def _select_rarest_trigrams(words: DataFrame, min_dice: float) -> DataFrame:
    """Keep enough of each word's rarest trigrams that any pair reaching ``min_dice`` shares one (prefix filtering).

    Such a pair shares at least ``min_dice / (2 - min_dice)`` of each word's trigrams, so the ``min_overlap - 1``
    most frequent ones can be dropped.
    """
    keys = ["source_table", "triple"]
    trigrams = words.withColumn("triple", explode(_trigrams("word")))
    with_counts = join_details(trigrams, trigrams.groupBy(*keys).count(), keys)
    sorted_trigrams = sort_array(collect_list(struct("count", "triple")))["triple"]
    n_trigrams = count("*")
    min_overlap = least(
        ceil(n_trigrams * min_dice / (2 - min(min_dice, 1)) - 1e-9), n_trigrams
    )
    prefixes = with_counts.groupBy(*words.columns).agg(
        F.slice(sorted_trigrams, 1, n_trigrams - min_overlap + 1).alias("triple")
    )
    return prefixes.withColumn("triple", explode("triple"))
