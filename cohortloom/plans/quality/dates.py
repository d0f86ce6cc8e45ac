"""Profile a site's date formats so they can be configured before unparsed rows are treated as undated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cohortloom.functions.logic import case_when
from cohortloom.functions.text import is_blank
from cohortloom.functions.times import parse_time
from cohortloom.operators.frames import add_pushdown_barrier, select_required

# Date formats known to occur in extracts, in format_no order.
CANDIDATE_FORMATS = (
    "M/d/yyyy",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy h:mm:ss a",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "M/yyyy",
)
BLANK, UNREADABLE = 0, -1


def count_date_formats(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = CANDIDATE_FORMATS
) -> DataFrame:
    """Return the row count and earliest and latest parsed timestamps per ``date_column`` and ``format_no``.

    ``format_no`` is the 1-based index of the first format that parses the whole value, or ``BLANK`` or
    ``UNREADABLE`` if none does.
    """
    values = select_required(df, columns).unpivot(
        [], list(columns), "date_column", "text"
    )
    parsed_columns = {
        f"as_{index}": parse_time("text", [fmt]) for index, fmt in enumerate(formats, 1)
    }
    branches = [
        (col(name).isNotNull(), index) for index, name in enumerate(parsed_columns, 1)
    ]
    format_no = case_when([*branches, (is_blank("text"), BLANK)], UNREADABLE)
    time = coalesce(*parsed_columns)
    return (
        add_pushdown_barrier(values.withColumns(parsed_columns), *parsed_columns)
        .groupBy("date_column", format_no.alias("format_no"))
        .agg(
            count("*").alias("n_rows"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )
    )
