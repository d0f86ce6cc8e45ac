"""Numeric parsing for result strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

from cohortloom.functions.logic import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite decimal number; null if it is invalid.

    The format is validated first because a plain cast parses ``7d`` as 7 and accepts ``NaN``, which
    compares greater than every clinical threshold.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def clean_number(text: ColumnOrName, only_if: Column | None = None) -> Column:
    """Parse a number that may include a unit or flag, such as ``7.2%`` or ``6.5 H``.

    Rows that do not satisfy ``only_if`` are passed to ``to_number`` without cleaning.
    """
    cleaned = regexp_replace(text, "[%a-zA-Z]+", "")
    return to_number(
        cleaned
        if only_if is None
        else when(only_if, cleaned).otherwise(as_column(text))
    )


def clamp(number: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a number to ``[low, high]``. Null values are preserved and null bounds are ignored."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)
