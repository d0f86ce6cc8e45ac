"""Conditional aggregates over the rows matching a concept.

Each takes a filter that selects the concept's rows, so that many concepts can be aggregated in a
single ``groupBy``. Where documented, the result is null rather than 0 for a group with no matching
rows, because research tables distinguish "no record" from "recorded as negative".
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, when

from cohortloom.functions.logic import ColumnOrName, as_column, flag
from cohortloom.functions.times import timestamp_ntz_literal


def _only(row_filter: ColumnOrName, value: ColumnOrName) -> Column:
    return when(as_column(row_filter), as_column(value))


def max_where(row_filter: ColumnOrName, value: ColumnOrName) -> Column:
    return F.max(_only(row_filter, value))


def min_where(row_filter: ColumnOrName, value: ColumnOrName) -> Column:
    return F.min(_only(row_filter, value))


def mean_where(row_filter: ColumnOrName, value: ColumnOrName) -> Column:
    return avg(_only(row_filter, value))


def sum_where(row_filter: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the matching rows; 0 if no rows match."""
    return coalesce(F.sum(_only(row_filter, value)), lit(0))


def count_dated_where(row_filter: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Count the matching rows with a non-null timestamp; 0 if no rows match."""
    return count(_only(row_filter, timestamp))


def count_if_where(row_filter: ColumnOrName, condition: ColumnOrName) -> Column:
    """Count the matching rows that satisfy ``condition``; null if no rows match."""
    return F.sum(_only(row_filter, flag(as_column(condition))))


def any_where(row_filter: ColumnOrName, condition: Column) -> Column:
    """Return 1 if any matching row satisfies ``condition``, else 0; null if no rows match."""
    return max_where(row_filter, flag(condition))


def presence_flag(row_filter: ColumnOrName) -> Column:
    """Return 1 if any row matches, else null."""
    return max_where(row_filter, lit(1))


def any_since(
    row_filter: ColumnOrName, timestamp: ColumnOrName, since: dt.date
) -> Column:
    """Return 1 if any matching row has a timestamp on or after ``since``, else 0; null if no rows match."""
    return any_where(row_filter, as_column(timestamp) >= timestamp_ntz_literal(since))
