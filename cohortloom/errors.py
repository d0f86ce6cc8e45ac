"""Input validation errors, raised before a job does any expensive work."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an extract, term list or argument is invalid."""


def require_columns(
    df: DataFrame, columns: Iterable[str], name: str = "the input"
) -> None:
    """Raise ``InputError`` if ``df`` is missing any of ``columns``. ``name`` identifies it in the error message."""
    actual_columns = df.columns
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{name} has no column {', '.join(missing_columns)}; it has {', '.join(actual_columns)}"
        )
