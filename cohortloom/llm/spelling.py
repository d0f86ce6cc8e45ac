"""Group spelling variants under a canonical form, using an asymmetric similarity join of chunks with q-grams.

Based on Qin et al., "Efficient Exact Edit Similarity Query Processing with the Asymmetric Signature Scheme" (SIGMOD
2011). Given two words at edit distance 1, the longer is split into two disjoint chunks. The edit affects only one
chunk, so the other is a positional q-gram of the second word, shifted by at most one. Joining chunks with these
q-grams gives candidate pairs, which are verified by comparing the remainders of the two words.

A hot chunk, shared by many words, would pair them all with each other. Their remainders must also be at edit distance
1, so they are split recursively until each q-gram matches only a few chunks. Candidates are never capped, so the
result is exact.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    levenshtein,
    lit,
    named_struct,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substr,
    translate,
    when,
    zeroifnull,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.llm.tasks import select_id_and_text, stored
from cohortloom.operators.frames import stack, add_constant_columns
from cohortloom.operators.joins import join_details

# ASCII letters and the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = r"A-Za-zÀ-ÿ"
HOT_CHUNK_THRESHOLD = 24

# Verification is quadratic in length, so longer remainders are split again even if few words share the chunk.
_VERIFIED_LENGTH = 256
_ENTRY_COLUMNS = ["key", "word", "n", "rest", "missing", "is_chunk"]


def extract_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters`` (a regex character class), lowercasing A-Z.

    Texts are never truncated, and null or empty texts produce no rows. Rows with null or duplicate ids are included.
    Other columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokens = regexp_extract_all(lowercased, lit(f"[{letters}]+"), 0)
    return select_id_and_text(docs).select("doc_id", explode(tokens).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``min_count`` rows, along with its count ``n``.

    Null words and other columns are ignored.
    """
    require_columns(occurrences, ["word"], "the words")
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, ratio: float = 2, crowded: int = HOT_CHUNK_THRESHOLD
) -> DataFrame:
    """Map each ``word`` to its canonical spelling, based on the word counts ``n``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``n_near`` is the number of neighbours:
    words that differ by one inserted, deleted or substituted code point. ``form`` is the most frequent neighbour, with
    ties broken by ascending code-point order, and ``form_n`` is its count. Both are null unless that count is at least
    ``ratio`` times ``n``. ``root`` is the result of following ``form`` transitively, or the word itself if it has none.

    Counts of duplicate words are summed. Null or empty words and counts below 1 are dropped. Words may be any length,
    other columns are ignored, and empty input gives empty output. ``crowded`` is the hot chunk threshold and does not
    affect the result.
    """
    require_columns(vocabulary, ["word", "n"], "the vocabulary")
    if ratio <= 1:
        raise InputError(
            "a form must be commoner than its variant: give a ratio above 1"
        )
    valid_words = vocabulary.filter((col("word") != "") & (col("n") > 0))
    words = stored(
        valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words"
    )

    pairs = find_one_edit_pairs(words, crowded)
    directed_edges = struct("word", "n", "other", "other_n"), _named_struct(
        word="other", n="other_n", other="word", other_n="n"
    )
    best_neighbour = F.min(_named_struct(rarity=-col("other_n"), form="other")).alias(
        "best"
    )
    neighbours = (
        pairs.select(inline(array(*directed_edges)))
        .groupBy("word", "n")
        .agg(count("*").alias("n_near"), best_neighbour)
    )
    has_form = -col("best.rarity") >= ratio * col("n")
    form = when(has_form, col("best.form"))
    form_n = when(has_form, -col("best.rarity"))
    neighbours = stored(
        neighbours.select("word", "n_near", form.alias("form"), form_n.alias("form_n")),
        "forms",
    )

    joined = words.join(neighbours, "word", "left").join(
        _resolve_roots(neighbours), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    n_near = zeroifnull("n_near").alias("n_near")
    return joined.select("word", "form", root, "n", n_near, "form_n")


def find_one_edit_pairs(
    words: DataFrame, crowded: int = HOT_CHUNK_THRESHOLD
) -> DataFrame:
    """Given distinct words, return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
    candidates = find_candidate_pairs(words, crowded)
    verified = candidates.filter(levenshtein("rest", "other_rest", 1) == 1)
    return verified.select("word", "n", "other", "other_n").distinct()


def find_candidate_pairs(
    words: DataFrame, crowded: int = HOT_CHUNK_THRESHOLD
) -> DataFrame:
    """Return the word pairs that match apart from their remainders, ``rest`` and ``other_rest``.

    Each word emits chunks for its own length, and q-grams to match words of the same length (``missing`` = 0) or one
    code point longer (``missing`` = 1). The join ``key`` encodes that length and every chunk a match must share.
    """
    full_words = words.select("word", "n", col("word").alias("rest"))
    signature_types = (0, True), (0, False), (1, False)
    pending = stack(
        add_constant_columns(full_words, missing=missing, is_chunk=is_chunk)
        for missing, is_chunk in signature_types
    )
    pending = pending.withColumn("key", _size().cast("string"))
    completed = []
    while True:
        entries = stored(
            _chunks(pending.filter("is_chunk")).union(
                _explode_positional_grams(pending.filter("NOT is_chunk"))
            ),
            "signatures",
        )
        n_chunks = count_if("is_chunk")
        max_length = F.max(_size())
        needs_split = (max_length > _VERIFIED_LENGTH) | (
            (n_chunks > crowded) & (max_length > 1)
        )
        # A word's chunk always matches one of its own q-grams, so a key needs a second q-gram to produce a pair.
        has_pairs = (n_chunks > 0) & (count("*") - n_chunks > 1)
        keys = entries.groupBy("key").agg(
            needs_split.alias("crowded"), has_pairs.alias("pairs_any")
        )
        keys = stored(keys.filter("pairs_any").drop("pairs_any"), "keys")
        completed.append((entries, keys.filter("NOT crowded")))
        if keys.filter("crowded").isEmpty():
            break
        pending = join_details(entries, keys.filter("crowded"), ["key"], "left_semi")

    entries, keys = map(stack, zip(*completed))
    chunks = join_details(entries.filter("is_chunk"), keys, ["key"], "left_semi")
    chunks = chunks.select("key", "word", "n", "rest").toDF(
        "key", "other", "other_n", "other_rest"
    )
    candidates = join_details(entries.filter("NOT is_chunk"), chunks, ["key"], "inner")
    return candidates.filter((col("missing") == 1) | (col("word") < col("other")))


def _size() -> Column:
    """Return the remainder length of the chunked word. For a q-gram, this is the word it is meant to match."""
    return length("rest") + col("missing")


def _explode_chunks(entries: DataFrame) -> DataFrame:
    """Explode each entry into two chunk rows, each with a ``number``, zero-based ``position`` and length ``q``."""
    half = shiftright(_size(), 1)
    first = _named_struct(number=lit(0), position=lit(0), q=half)
    second = _named_struct(number=lit(1), position=half, q=_size() - half)
    return entries.select("*", inline(array(first, second)))


def _chunks(entries: DataFrame) -> DataFrame:
    return _move_gram_to_key(_explode_chunks(entries), col("position"))


def _explode_positional_grams(entries: DataFrame) -> DataFrame:
    """Generate the positional q-grams within one position of each chunk, pruning shifts ruled out by the word lengths.

    An edit after a chunk does not shift it, while an edit before it shifts it by the difference in length.
    """
    grams = _explode_chunks(entries).withColumn(
        "shift", explode(sequence(lit(-1), lit(1)))
    )
    valid_grams = grams.filter(col("shift") == -col("number") * col("missing"))
    valid_grams = valid_grams.filter(col("position") + col("shift") >= 0)
    return _move_gram_to_key(valid_grams, col("position") + col("shift"))


def _move_gram_to_key(entries: DataFrame, position: Column) -> DataFrame:
    """Remove the ``q`` code points at ``position`` from ``rest`` and append them to ``key``."""
    key = concat_ws(":", "key", "number", substr("rest", position + 1, col("q")))
    remainder = concat(left("rest", position), substr("rest", position + col("q") + 1))
    return entries.withColumns({"key": key, "rest": remainder}).select(*_ENTRY_COLUMNS)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling.

    Counts strictly increase along a chain, so there are no cycles.
    """
    roots = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_roots = join_details(roots, roots.toDF("root", "further"), ["root"])
        next_roots = stored(
            next_roots.withColumn("root", coalesce("further", "root")), "roots"
        )
        roots = next_roots.drop("further")
        if next_roots.filter(col("further").isNotNull()).isEmpty():
            return roots


def _named_struct(**fields: Column | str) -> Column:
    return named_struct(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )
