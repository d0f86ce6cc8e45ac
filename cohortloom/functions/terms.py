"""Exact and regex matching of a string column against a list of terms."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import lit

from cohortloom.functions.logic import ColumnOrName, any_of, as_column

# A term made only of ordinary characters, escapes and simple (a|b) groups is safe to combine into a
# larger alternation. A top-level |, an inline flag or a backreference would change its meaning there.
_COMBINABLE_TERM_PATTERN = re.compile(
    r"(?:[^|(\\]|\\[^0-9Qk]|\((?:\?:|(?!\?))[^()\\\[]*\))*"
)


def match_exact(text: ColumnOrName, terms: Collection[str]) -> Column:
    """Check whether the value equals any term, including case and whitespace; null for null input."""
    return as_column(text).isin(sorted(terms)) if terms else lit(False)


def match_pattern(text: ColumnOrName, terms: Collection[str]) -> Column:
    """Check whether any term matches as a case-insensitive regex between word boundaries.

    Returns null for null input. Terms are combined into one regex where possible, so the value is scanned
    for word boundaries once instead of once per term.
    """
    combinable_terms = sorted(
        term for term in terms if _COMBINABLE_TERM_PATTERN.fullmatch(term)
    )
    patterns = [f"(?:{'|'.join(combinable_terms)})"] if combinable_terms else []
    patterns += sorted(set(terms).difference(combinable_terms))
    return any_of(as_column(text).rlike(rf"(?iU)\b{pattern}\b") for pattern in patterns)
