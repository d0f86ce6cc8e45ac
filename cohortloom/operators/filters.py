"""Row filters on timestamps, years, text and null values."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohortloom.functions.logic import all_of
from cohortloom.functions.text import contains_pattern, equals_ignoring_case
from cohortloom.functions.times import FIRST_STUDY_YEAR, timestamp_ntz_literal
from cohortloom.operators.frames import add_pushdown_barrier


def within_bounds(
    timestamp: Column, start: dt.date | None = None, end: dt.date | None = None
) -> Column:
    """Return a predicate for timestamps within the inclusive bounds. A null timestamp fails any bound.

    A ``date`` as ``end`` includes that whole day; pass a ``datetime`` for an exact cutoff.
    """
    if end is not None and not isinstance(end, dt.datetime):
        end = dt.datetime.combine(end, dt.time.max)
    conditions = [timestamp >= timestamp_ntz_literal(start)] if start else []
    conditions += [timestamp <= timestamp_ntz_literal(end)] if end else []
    return all_of(conditions)


def within_years(
    year: Column, start: dt.date | None = None, end: dt.date | None = None
) -> Column:
    """Return a predicate for years that overlap the bounds. On a partition column, this enables partition pruning."""
    conditions = [year >= start.year] if start else []
    conditions += [year <= end.year] if end else []
    return all_of(conditions)


def filter_time(
    df: DataFrame, column: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Keep rows whose ``column`` is between ``start`` and ``end``, as defined by ``within_bounds``."""
    if start is None and end is None:
        return df
    return add_pushdown_barrier(df, column).filter(
        within_bounds(col(column), start, end)
    )


def filter_min_year(
    df: DataFrame, column: str, year: int = FIRST_STUDY_YEAR
) -> DataFrame:
    """Keep rows with a timestamp in ``year`` or later."""
    return filter_time(df, column, start=dt.date(year, 1, 1))


def filter_value(
    df: DataFrame,
    column: str,
    value: str,
    ignore_case: bool = False,
    negate: bool = False,
) -> DataFrame:
    """Keep rows whose ``column`` equals ``value``. With ``negate``, keep all other rows, including nulls."""
    is_match = (
        equals_ignoring_case(column, [value])
        if ignore_case
        else col(column).eqNullSafe(value)
    )
    return df.filter(~is_match if negate else is_match)


def exclude_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose ``column`` contains a case-insensitive match for the regex. Nulls are kept."""
    return df.filter(~contains_pattern(column, pattern))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, typically right after parsing them."""
    return add_pushdown_barrier(df, *columns).filter(
        all_of(col(column).isNotNull() for column in columns)
    )
