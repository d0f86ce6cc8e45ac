"""Predicates and cleaning functions for raw string columns and file paths."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring_index

from cohortloom.functions.logic import ColumnOrName, as_column, holds

WHITESPACE = " \t\n\r\f\v"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's ``trim`` would leave tabs and newlines."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return ~holds(strip(text) != "")


def equals_ignoring_case(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the untrimmed string equals any of ``values``, ignoring case; false for null."""
    alternation = "|".join(re.escape(value) for value in values)
    return contains_pattern(text, rf"\A(?:{alternation})\z")


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check for a case-insensitive regex match anywhere in the string, even inside a word; false for null."""
    return holds(as_column(text).rlike(f"(?iu){pattern}"))


def file_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def file_label(path: ColumnOrName) -> Column:
    """Extract the variable label: the file name up to the first underscore, or the whole name if it has none."""
    return substring_index(file_name(path), "_", 1)
