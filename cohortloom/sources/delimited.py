"""Load pipe-delimited, unquoted extracts into tables of string columns.

Spark's CSV reader can only handle an invalid header by failing the whole job, and it misses short lines once columns
are pruned. Instead, each file's header is fetched and validated separately, and the file is then read once as text:
each line is either parsed into fields or quarantined with a reason. This does not shuffle the lines as long as the
file listing is small enough to broadcast.
"""

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    octet_length,
    replace,
    row_number,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from cohortloom.errors import InputError
from cohortloom.functions.aggregates import min_where, sum_where
from cohortloom.functions.logic import any_of, case_when
from cohortloom.functions.text import strip
from cohortloom.layouts import SEPARATOR, Layout
from cohortloom.operators.frames import add_pushdown_barrier, add_constant_columns
from cohortloom.operators.joins import join_details
from cohortloom.sources.lines import (
    get_first_lines,
    scan_text,
    source_file,
    with_position,
)
from cohortloom.sources.manifests import (
    iter_listed_paths,
    read_listed_files,
    read_first_lines,
    read_manifests,
)
from cohortloom.sources.tables import SOURCE_LINE
from cohortloom.storage import Location, escape_glob
from cohortloom.workspace import materialize

log = logging.getLogger(__name__)

# Maps each line kind to its count column.
LINE_COUNT_COLUMNS = {
    "blank": "n_blank",
    "header": "n_headers",
    "rejected": "n_rejected",
    "short": "n_short",
    "long": "n_long",
    "good": "n_good",
}


@dataclass(frozen=True)
class LoadResult:
    """The result of loading an extract. Materialize ``routed`` before using more than one view of it."""

    routed: DataFrame
    """One row per line per listing entry: string columns (null unless valid), ``row_order`` and ``SOURCE_LINE``."""
    listed: DataFrame
    """One row per listing entry, with ``file_path`` and ``status`` (loaded, rejected or missing)."""

    @property
    def is_good(self) -> Column:
        return col(SOURCE_LINE)["kind"] == "good"

    @property
    def ordered_rows(self) -> DataFrame:
        """The valid rows as string columns, with ``row_order`` giving their position in the listed files."""
        return self.routed.filter(self.is_good).drop(SOURCE_LINE)

    @property
    def rows(self) -> DataFrame:
        return self.ordered_rows.drop("row_order")

    @property
    def quarantine(self) -> DataFrame:
        """Each file's distinct lines with too few or too many fields, with their occurrence count in ``n_lines``."""
        malformed_lines = self._lines().filter(col("kind").isin("short", "long"))
        return malformed_lines.groupBy("file_path", "n_fields", "line_text").agg(
            count("*").alias("n_lines")
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with ``status``, the ``LINE_COUNT_COLUMNS`` and ``times_listed``."""
        counts = (
            count_if(col("kind") == kind).alias(name)
            for kind, name in LINE_COUNT_COLUMNS.items()
        )
        files = self.listed.groupBy("file_path", "status").agg(
            count("*").alias("times_listed")
        )
        file_stats = files.join(
            self._lines().groupBy("file_path").agg(*counts), "file_path", "left"
        )
        return file_stats.select(
            "file_path", "status", *LINE_COUNT_COLUMNS.values(), "times_listed"
        )

    def summary(self) -> dict[str, int]:
        return summarize_files(self.files)

    def _lines(self) -> DataFrame:
        return self.routed.select(f"{SOURCE_LINE}.*").filter("first_reading")


def summarize_files(files: DataFrame) -> dict[str, int]:
    """Return the file count per status and the quarantined line count from ``LoadResult.files``."""
    status = col("status")
    counts = [
        count_if(status == name).alias(f"{name}_files")
        for name in ("loaded", "rejected", "missing")
    ]
    malformed_count = sum_where(
        status == "loaded", col("n_short") + col("n_long")
    ).alias("ragged_lines")
    return files.agg(*counts, malformed_count).first().asDict()


def split_line(column: str = "line_text") -> Column:
    return split(column, rf"\{SEPARATOR}")


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at ``index`` unchanged, or null if it is empty."""
    return nullif(get(fields, index), lit(""))


def classify_lines(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Strip each line, and add its ``kind`` (blank, header or data) and ``n_fields``.

    Headers are detected by their first field alone, anywhere in the file, because files are often concatenated.
    """
    line = col("line_text")
    is_header = substring_index(line, SEPARATOR, 1).isin(
        sorted({layout.fields[0] for layout in layouts})
    )
    n_separators = octet_length(line) - octet_length(replace(line, lit(SEPARATOR)))
    return add_pushdown_barrier(
        lines.withColumn("line_text", strip(line)), "line_text"
    ).withColumns(
        {
            "kind": when(line == "", "blank")
            .when(is_header, "header")
            .otherwise("data"),
            "n_fields": n_separators + 1,
        }
    )


def count_lines_by_kind(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Count lines by file, kind and field count for auditing, giving ``n_lines`` and each group's first ``position``.

    ``line_text`` is kept only for known layout headers, so each file yields few rows regardless of its content.
    """
    is_known_header = col("line_text").isin([layout.header for layout in layouts])
    return (
        classify_lines(lines, layouts)
        .groupBy(
            "file_path",
            "kind",
            "n_fields",
            when(is_known_header, col("line_text")).alias("line_text"),
        )
        .agg(
            count("*").alias("n_lines"),
            min_where(col("block") == 0, "position").alias("position"),
        )
    )


def audit_files(line_counts: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Aggregate ``count_lines_by_kind`` output per file, with the ``extract_name`` whose header is its first line.

    The ``LINE_COUNT_COLUMNS`` sum to the file's line count. Data lines in a file without a known header are rejected.
    """
    kind = col("kind")
    header_matches = [
        min_where(col("line_text") == layout.header, "position") == F.min("position")
        for layout in layouts
    ]

    def count_data_lines(compare: Callable[[Column, int], Column]) -> Column:
        conditions = (
            (kind == "data") & compare(col("n_fields"), len(layout.fields))
            for layout in layouts
        )
        return case_when(
            zip(
                header_matches,
                (sum_where(condition, "n_lines") for condition in conditions),
            ),
            0,
        )

    return line_counts.groupBy("file_path").agg(
        case_when(zip(header_matches, (layout.name for layout in layouts))).alias(
            "extract_name"
        ),
        sum_where(kind == "blank", "n_lines").alias("n_blank"),
        sum_where(kind == "header", "n_lines").alias("n_headers"),
        when(any_of(header_matches), 0)
        .otherwise(sum_where(kind == "data", "n_lines"))
        .alias("n_rejected"),
        count_data_lines(operator.lt).alias("n_short"),
        count_data_lines(operator.gt).alias("n_long"),
        count_data_lines(operator.eq).alias("n_good"),
    )


def load_lines(
    lines: DataFrame,
    layout: Layout,
    listing: DataFrame | None = None,
    first_lines: DataFrame | None = None,
) -> LoadResult:
    """Load an extract from a lines table. ``first_lines`` is an optional precomputed ``get_first_lines`` result.

    ``listing`` has one row per file read, with a ``file_path`` and the sort key ``listed_at``.
    Without it every file is read once. A listed file with no lines counts as missing.
    """
    first_lines = first_lines or get_first_lines(lines)
    first_line = col("line_text")
    listed_files = (
        add_constant_columns(first_lines, listed_at=0)
        if listing is None
        else join_details(listing, first_lines, ["file_path"])
    )
    status = (
        when(first_line == layout.header, "loaded")
        .when(first_line.isNotNull(), "rejected")
        .otherwise("missing")
    )
    is_first_read = (
        row_number().over(Window.partitionBy("file_path").orderBy("listed_at")) == 1
    )
    listed_files = listed_files.select(
        "file_path",
        "listed_at",
        status.alias("status"),
        is_first_read.alias("first_reading"),
    )
    listed_files = materialize(listed_files, "listed-files")
    return LoadResult(_parse_and_route_lines(lines, layout, listed_files), listed_files)


def load_manifests(
    spark: SparkSession,
    layout: Layout,
    manifests: Sequence[str],
    root: str | None = None,
) -> LoadResult:
    """Load the files listed in the manifests. A file listed twice counts twice."""
    return _load_listed(read_manifests(spark, manifests, root), layout)


def read_extract(
    spark: SparkSession,
    layout: Layout,
    manifests: Sequence[str],
    root: str | None = None,
) -> DataFrame:
    """Read an extract directly from its files, with ``row_order``, for jobs that skip ingestion.

    Logs a warning if any files or lines are skipped, and raises ``InputError`` if no file can be loaded.
    """
    result = load_manifests(spark, layout, manifests, root)
    summary = result.summary()
    if not summary["loaded_files"]:
        raise InputError(
            f"no listed file starts with the {layout.name} header {layout.header}: {summary}"
        )
    if summary["rejected_files"] or summary["missing_files"] or summary["ragged_lines"]:
        log.warning("part of the %s extract was set aside: %s", layout.name, summary)
    return result.ordered_rows


def infer_layout_from_header(
    spark: SparkSession,
    layout: Layout,
    manifests: Sequence[str],
    root: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> Layout:
    """Return ``layout`` with the header of the first listed file, for sites whose extracts have different fields."""
    for _, header in read_first_lines(
        spark,
        iter_listed_paths(read_manifests(spark, manifests, root).orderBy("listed_at")),
    ):
        if header:
            return layout.with_header(header, renames)
    raise InputError(f"the manifests of {layout.name} list no file with a header")


def path_matches_extract(layout: Layout, root: str) -> Column:
    """Return true for files under ``root`` whose relative path contains the extract's code."""
    prefix = root.rstrip("/") + "/"
    path = col("file_path")
    return path.startswith(prefix) & substr(path, lit(len(prefix) + 1)).contains(
        layout.name
    )


def scan_folder(spark: SparkSession, root: str, layouts: Sequence[Layout]) -> DataFrame:
    """Scan ``root`` recursively and return a lines table of the files whose path matches any of the extracts."""
    qualified_root = Location(spark, root).qualified()
    return with_position(
        scan_text(spark, [root]).filter(
            any_of(path_matches_extract(layout, qualified_root) for layout in layouts)
        )
    )


def load_folder(spark: SparkSession, layout: Layout, root: str) -> LoadResult:
    """Load every file under ``root`` whose path matches the extract, without a manifest."""
    files = spark.read.load(escape_glob(root), "binaryFile", recursiveFileLookup=True)
    matching_files = files.select(source_file().alias("file_path")).filter(
        path_matches_extract(layout, Location(spark, root).qualified())
    )
    return _load_listed(
        matching_files.withColumn("listed_at", col("file_path")), layout
    )


def _load_listed(listing: DataFrame, layout: Layout) -> LoadResult:
    lines, first_lines = read_listed_files(listing)
    return load_lines(lines, layout, listing, first_lines)


def _parse_and_route_lines(
    lines: DataFrame, layout: Layout, listed_files: DataFrame
) -> DataFrame:
    kind = col("kind")
    n_fields = col("n_fields")
    n_expected = len(layout.fields)
    error_cases = (
        (col("status") == "rejected", "rejected"),
        (n_fields < n_expected, "short"),
        (n_fields > n_expected, "long"),
    )
    classified = join_details(
        classify_lines(lines, [layout]), listed_files, ["file_path"], "inner"
    )
    classified = classified.withColumn(
        "kind", case_when([(kind != "data", kind), *error_cases], "good")
    )
    parsed = add_pushdown_barrier(
        classified.withColumn("fields", when(kind == "good", split_line())),
        "kind",
        "fields",
    )
    malformed_text = when(kind.isin("short", "long"), col("line_text")).alias(
        "line_text"
    )
    return parsed.select(
        *(
            field_at(col("fields"), index).alias(column)
            for index, column in enumerate(layout.columns)
        ),
        struct("listed_at", "block", "position").alias("row_order"),
        struct("file_path", "first_reading", kind, n_fields, malformed_text).alias(
            SOURCE_LINE
        ),
    )
