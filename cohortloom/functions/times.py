"""Helpers for timezone-naive timestamps, intervals and the two-year study periods."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    date_format,
    extract,
    get_json_object,
    greatest,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_add,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)

from cohortloom.errors import InputError
from cohortloom.functions.logic import ColumnOrName, as_column, holds
from cohortloom.functions.text import strip

# Study calendar: two-year periods counted from 2000. Status is carried forward across ten periods.
FIRST_STUDY_YEAR = 2000
PERIOD_YEARS = 2
STUDY_PERIODS = 10

_MONTH_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})( \d\d?:\d\d(?::\d\d)?)?"
_YEAR_FIRST_PATTERN = r"((?!0000)\d{4})-(\d\d)-(\d\d)([ T]\d\d:\d\d:\d\d)?"
_TIMESTAMP_PATTERN = (
    rf"(?s)\A(?:\s*(?:{_MONTH_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN})\s*\z|.*)"
)
_ISO_TIMESTAMP_REPLACEMENT = "$3$5-$1$6-$2$7$4$8"

# Supported Spark datetime pattern fields, each mapped to a regex matching its values.
FORMAT_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(["MM", "dd", "HH", "hh", "mm", "ss"], r"\d\d"),
    **dict.fromkeys(["M", "d", "H", "h"], r"\d\d?"),
    **{"S" * digits: r"\d" * digits for digits in range(1, 10)},
    "a": "[AP]M",
}


def parse_time(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse ``M/d/yyyy[ H:mm[:ss]]`` or ``yyyy-MM-dd[( |T)HH:mm:ss]``; null for anything else.

    A single regex replacement normalizes both formats to year-month-day order and discards all other text.
    Casting the result is cheaper than trying each format in turn, and involves no time zone conversion.

    If ``formats`` are given, such as ``d.M.yyyy h:mm a``, the first one that matches the whole trimmed string is
    used instead. Formats consist of ``FORMAT_FIELDS``, and any other character is treated as a literal.
    """
    if formats:
        return coalesce(*(_parse_with_format(strip(text), fmt) for fmt in formats))
    return regexp_replace(
        text, _TIMESTAMP_PATTERN, _ISO_TIMESTAMP_REPLACEMENT
    ).try_cast("timestamp_ntz")


def normalize_timestamp_string(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Normalize strings matching one of ``formats`` to ``yyyy-MM-dd HH:mm:ss``, leaving others unchanged."""
    return coalesce(
        left(parse_time(text, formats).cast("string"), lit(len("yyyy-MM-dd HH:mm:ss"))),
        text,
    )


def format_time(timestamp: ColumnOrName, fmt: str) -> Column:
    """Format a ``timestamp_ntz``. Spark's ``date_format`` would shift times in a DST gap of the session time zone."""
    as_json = to_json(
        struct(as_column(timestamp).alias("time")),
        {"timestampNTZFormat": _translate_format(fmt)[1]},
    )
    return get_json_object(as_json, "$.time")


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal, using midnight for dates."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def cast_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def date_text(timestamp: ColumnOrName) -> Column:
    """Format the date part as ``MM/dd/yyyy``."""
    return date_format(cast_to_date(timestamp), "MM/dd/yyyy")


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete 24-hour days from ``start`` to ``end``: 29 days and 23 hours returns 29."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("long")


def is_before(timestamp: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether ``timestamp`` is strictly earlier than ``other``; false if either is null."""
    return holds(as_column(timestamp) < as_column(other))


def period_of_year(
    year: ColumnOrName, origin: int = FIRST_STUDY_YEAR, width: int = PERIOD_YEARS
) -> Column:
    """Map a year to its study period: by default 1 through 2002, 2 for 2003-04 and so on. Null maps to period 1."""
    return greatest(lit(1), ceil((as_column(year).cast("long") - origin) / width)).cast(
        "int"
    )


def get_period(
    timestamp: ColumnOrName, origin: int = FIRST_STUDY_YEAR, width: int = PERIOD_YEARS
) -> Column:
    return period_of_year(F.year(timestamp), origin, width)


def period_label(period: ColumnOrName) -> Column:
    """Format a period number as a label, such as ``Period_3``."""
    return concat(lit("Period_"), as_column(period).cast("string"))


def period_number(label: ColumnOrName) -> Column:
    """Extract the first integer in a label, such as 3 from ``r_period_3``; null if there is none."""
    return regexp_extract(label, r"(\d+)", 1).try_cast("int")


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Parse as UTC to avoid DST gaps. Check a regex first, since Spark is lenient about digits and slow to fail."""
    regex, spark_pattern = _translate_format(fmt)
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{spark_pattern}X"))
    timestamp = timestamp_add(
        "MICROSECOND",
        unix_micros(utc_timestamp),
        timestamp_ntz_literal(dt.date(1970, 1, 1)),
    )
    return when(text.rlike(rf"\A{regex}\z"), timestamp)


def _translate_format(fmt: str) -> tuple[str, str]:
    """Translate a date format into a validation regex and a Spark datetime pattern."""
    regex = spark_pattern = ""
    for field, _, literal in re.findall(r"(([yMdHhmsSa])\2*)|([^yMdHhmsSa]+)", fmt):
        if field and field not in FORMAT_FIELDS:
            raise InputError(
                f"date format {fmt!r} has unknown field {field}; use {', '.join(FORMAT_FIELDS)}"
            )
        literal = literal.replace("'", "")
        regex += FORMAT_FIELDS[field] if field else re.escape(literal)
        spark_pattern += f"'{literal}'" if literal else field
    if "yyyy" not in fmt:
        raise InputError(f"date format {fmt!r} has no year yyyy")
    return regex, spark_pattern
