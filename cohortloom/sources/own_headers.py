"""Load arbitrary pipe-delimited extracts, inferring the schema from each file's header.

No layout is known in advance, and the files of one extract may differ in column order and count. Fields are therefore
stored as arrays aligned to one merged header per extract, and all extracts are loaded in a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    min_by,
    size,
    transform,
    when,
)

from cohortloom.errors import InputError
from cohortloom.functions.text import strip
from cohortloom.layouts import SEPARATOR, SUBJECT_FIELD, Layout
from cohortloom.operators.frames import (
    add_pushdown_barrier,
    stack,
    add_constant_columns,
)
from cohortloom.operators.joins import join_details
from cohortloom.sources.delimited import field_at, split_line
from cohortloom.sources.lines import get_first_lines
from cohortloom.sources.manifests import read_listed_files, read_manifests
from cohortloom.workspace import materialize


@dataclass(frozen=True)
class InferredSchemaLoadResult:
    """The result of loading extracts with schemas inferred from their headers."""

    files: DataFrame
    """One row per listing entry: ``extract_name``, ``file_path`` and ``status`` (loaded, rejected or missing)."""
    headers: DataFrame
    """The merged ``header`` per ``extract_name``: columns of the first loaded file by path, then the rest sorted."""
    records: DataFrame
    """One row per data line: ``extract_name``, ``file_path``, ``empi``, and either ``fields`` or ``ragged_line``."""

    def table(self, extract_name: str) -> tuple[Layout, DataFrame]:
        """Return an extract's inferred layout and its valid rows as string columns."""
        header_row = self.headers.filter(col("extract_name") == extract_name).first()
        if not header_row:
            raise InputError(
                f"no listed file of {extract_name} has a header with {SUBJECT_FIELD} and distinct names"
            )
        layout = Layout(extract_name, extract_name, SUBJECT_FIELD).with_header(
            SEPARATOR.join(header_row.header)
        )
        valid_rows = self.records.filter(
            (col("extract_name") == extract_name) & col("ragged_line").isNull()
        )
        columns = (
            field_at(col("fields"), index).alias(name)
            for index, name in enumerate(layout.columns)
        )
        return layout, add_pushdown_barrier(valid_rows, "fields").select(*columns)


def load_with_inferred_schema(
    lines: DataFrame, listing: DataFrame, first_lines: DataFrame | None = None
) -> InferredSchemaLoadResult:
    """Load extracts from a lines table. ``listing`` has an ``extract_name`` and a ``file_path`` per file read.

    A file is rejected if its header lacks the subject id or has duplicate names. Blank lines and repeated headers
    (detected by the subject id field) are dropped. ``first_lines`` is optional precomputed ``get_first_lines`` output.
    """
    names = col("names")
    is_valid_header = array_contains(names, SUBJECT_FIELD) & (
        size(array_distinct(names)) == size(names)
    )
    status = (
        when(names.isNull(), "missing")
        .when(is_valid_header, "loaded")
        .otherwise("rejected")
    )
    file_headers = (first_lines or get_first_lines(lines)).select(
        "file_path", split_line().alias("names")
    )
    files = join_details(
        listing.select("extract_name", "file_path"), file_headers, ["file_path"]
    ).withColumn("status", status)
    files = materialize(files, "listed-files")

    loaded_files = files.filter(col("status") == "loaded")
    base_names = min_by(names, "file_path")
    all_names = flatten(collect_set(names))
    merged_header = concat(
        base_names, array_sort(array_except(all_names, base_names))
    ).alias("header")
    headers = loaded_files.groupBy("extract_name").agg(merged_header)
    column_mappings = loaded_files.join(headers, "extract_name").select(
        "extract_name",
        "file_path",
        size(names).alias("width"),
        (array_position(names, SUBJECT_FIELD) - 1).cast("int").alias("subject_place"),
        transform(
            "header", lambda name: (array_position(names, name) - 1).cast("int")
        ).alias("places"),
    )
    return InferredSchemaLoadResult(
        files.drop("names"),
        headers,
        _records(lines, materialize(column_mappings, "file-readings")),
    )


def load_extracts_with_inferred_schema(
    spark: SparkSession, manifests: Mapping[str, Sequence[str]], root: str | None = None
) -> InferredSchemaLoadResult:
    """Run ``load_with_inferred_schema`` on the files listed in each extract's manifests."""
    listing = stack(
        add_constant_columns(read_manifests(spark, paths, root), extract_name=name)
        for name, paths in manifests.items()
    )
    lines, first_lines = read_listed_files(listing)
    return load_with_inferred_schema(lines, listing, first_lines)


def _records(lines: DataFrame, column_mappings: DataFrame) -> DataFrame:
    stripped = add_pushdown_barrier(
        lines.select("file_path", strip("line_text").alias("line_text")), "line_text"
    )
    parsed = join_details(
        stripped.filter(col("line_text") != ""), column_mappings, ["file_path"], "inner"
    )
    parsed = add_pushdown_barrier(parsed.withColumn("fields", split_line()), "fields")
    empi = get("fields", "subject_place")
    is_well_formed = size("fields") == col("width")
    aligned_fields = transform(
        "places", lambda index: coalesce(get("fields", index), lit(""))
    )
    return parsed.filter(~empi.eqNullSafe(SUBJECT_FIELD)).select(
        "extract_name",
        "file_path",
        empi.alias("empi"),
        when(is_well_formed, aligned_fields).alias("fields"),
        when(~is_well_formed, col("line_text")).alias("ragged_line"),
    )
