"""Search fields for any number of literal terms by joining to an inverted index instead of building one large regex.

Most entries in a pattern list are literal names. With word boundaries, such a term matches only if each of its words
is a whole word in the field. Each term is therefore indexed by the word that the fewest terms share, and checked only
against fields that contain that word. Candidates are verified with the usual regex, so the matches are identical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    upper,
)

from cohortloom.functions.logic import ColumnOrName, as_column
from cohortloom.operators.frames import add_pushdown_barrier
from cohortloom.operators.joins import join_details

_LITERAL_PATTERN = r"\A(?:[^\\.\[\]{}()*+?^$|]++|\\[\p{Punct} ])*+\z"
_WORD_PATTERN = r"(?U)\w+"


def is_literal(term: ColumnOrName) -> Column:
    """Return a predicate for patterns with at least one word and no unescaped regex metacharacters."""
    return as_column(term).rlike(_LITERAL_PATTERN) & as_column(term).rlike(
        _WORD_PATTERN
    )


def index_terms(terms: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a table of literal ``term`` values and index each by its rarest ``word`` within its ``scope``."""
    keys = [*scope, "word"]
    words = _explode_words(terms.distinct().withColumn("folded", _normalized_term()))
    counts = join_details(words, words.groupBy(*keys).count(), keys)
    rarest_word = F.min(struct("count", -length("word"), "word"))["word"]
    return (
        counts.groupBy(*terms.columns)
        .agg(rarest_word.alias("word"))
        .withColumn("spelling", _normalized_term())
    )


def find_terms(
    df: DataFrame, term_index: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``df`` to every row from ``index_terms`` whose term occurs in its ``value``."""
    words = _explode_words(df.withColumn("folded", _casefold("value")))
    candidates = join_details(words, term_index, [*scope, "word"], "inner")
    is_match = regexp_like("value", concat(lit(r"(?iU)\b"), "term", lit(r"\b")))
    return candidates.filter(col("folded").contains(col("spelling")) & is_match).drop(
        "folded", "word", "spelling"
    )


def _casefold(text: ColumnOrName) -> Column:
    """Normalize case so that strings equivalent under a case-insensitive regex compare equal.

    The Kelvin sign and final sigma, for example, need both conversions; Catalyst drops one if they are adjacent.
    """
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return upper(replace(lowered, lit("ß"), lit("ss")))


def _normalized_term() -> Column:
    return _casefold(regexp_replace("term", r"\\(.)", "$1"))


def _explode_words(df: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all("folded", lit(_WORD_PATTERN), 0))
    return add_pushdown_barrier(df, "folded").withColumn("word", explode(words))
