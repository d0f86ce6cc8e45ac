"""List the distinct item names in the extracts, for use in building term lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, size, when

from cohortloom.functions.aggregates import sum_where
from cohortloom.functions.logic import case_when
from cohortloom.layouts import ITEM_LAYOUTS, Layout, get_layout
from cohortloom.operators.frames import add_pushdown_barrier, union_tables
from cohortloom.operators.joins import join_details
from cohortloom.operators.summaries import get_distinct_items
from cohortloom.outcome import JobResult
from cohortloom.sources.delimited import (
    audit_files,
    classify_lines,
    field_at,
    split_line,
    path_matches_extract,
    scan_folder,
    count_lines_by_kind,
)
from cohortloom.sources.sinks import (
    count_invalid_list_entries,
    write_csv,
    write_list,
    write_lists,
)
from cohortloom.storage import Location
from cohortloom.workspace import materialize


def export_item_list(df: DataFrame, column: str, output_path: str) -> JobResult:
    """Write the sorted distinct values of an extract column as a list of candidate exact-match terms."""
    items = materialize(get_distinct_items(df, column), "items")
    write_list(items.orderBy("item"), "item", output_path)
    return JobResult(
        items, {"unlisted_items": count_invalid_list_entries(items, "item")}
    )


def export_item_lists(extracts: Mapping[str, DataFrame], output_dir: str) -> JobResult:
    """Write the distinct items of each loaded extract to ``output_dir/source_table=<table>``."""
    items_by_table = {
        table: get_distinct_items(df, get_layout(table).item_column)
        for table, df in extracts.items()
    }
    items = materialize(union_tables(items_by_table), "items")
    write_lists(items, "item", "source_table", extracts, output_dir)
    return JobResult(
        items, {"unlisted_items": count_invalid_list_entries(items, "item")}
    )


def files_found(lines: DataFrame, root: str, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per extract and matching file path under ``root``, marked ``accepted`` if the header matches."""
    extract_names = array(
        *(when(path_matches_extract(layout, root), layout.name) for layout in layouts)
    )
    audit = audit_files(count_lines_by_kind(lines, layouts), layouts).withColumnRenamed(
        "extract_name", "header_of"
    )
    matched_files = audit.withColumn("extract_name", explode(extract_names)).dropna(
        subset=["extract_name"]
    )
    header_matches = col("extract_name").eqNullSafe(col("header_of"))
    n_ragged = col("n_short") + col("n_long")
    return matched_files.select(
        "extract_name",
        "file_path",
        header_matches.alias("accepted"),
        n_ragged.alias("n_ragged"),
    )


def extract_file_items(
    lines: DataFrame, files: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return distinct ``extract_name`` and ``item`` pairs from well-formed lines in files accepted by ``files_found``."""
    is_extract = [col("extract_name") == layout.name for layout in layouts]
    field_count = case_when(zip(is_extract, (len(layout.fields) for layout in layouts)))
    item_index = case_when(
        zip(
            is_extract, (layout.columns.index(layout.item_column) for layout in layouts)
        )
    )
    accepted_files = files.filter("accepted").withColumns(
        {"width": field_count, "item_index": item_index}
    )

    data_lines = join_details(
        classify_lines(lines, layouts).filter(col("kind") == "data"),
        accepted_files,
        ["file_path"],
        "inner",
    )
    valid_lines = add_pushdown_barrier(
        data_lines.withColumn("fields", split_line()), "fields"
    ).filter(size("fields") == col("width"))
    return valid_lines.select(
        "extract_name", field_at(col("fields"), col("item_index")).alias("item")
    ).distinct()


def export_file_items(
    lines: DataFrame,
    root: str,
    output_dir: str,
    layouts: Sequence[Layout] = ITEM_LAYOUTS,
) -> JobResult:
    """Export item lists directly from raw landing file lines, before any manifest exists.

    Writes under ``output_dir`` each extract's sorted manifest (``manifests``) and item list (``items``), plus
    a CSV report of rejected files and ragged line counts (``files``).
    """
    files = materialize(files_found(lines, root, layouts), "files-found")
    items = materialize(extract_file_items(lines, files, layouts), "file-items")
    extract_names = [layout.name for layout in layouts]
    write_lists(
        files.orderBy("extract_name", "file_path"),
        "file_path",
        "extract_name",
        extract_names,
        f"{output_dir}/manifests",
    )
    write_lists(items, "item", "extract_name", extract_names, f"{output_dir}/items")
    write_csv(files, f"{output_dir}/files")
    totals = files.agg(
        count("*").alias("files_found"),
        count_if(~col("accepted")).alias("rejected_files"),
        sum_where("accepted", "n_ragged").alias("ragged_lines"),
    )
    return JobResult(
        items,
        {
            **totals.first().asDict(),
            "unlisted_items": count_invalid_list_entries(items, "item"),
        },
    )


def export_folder_items(
    spark: SparkSession, root: str, extract_names: Sequence[str], output_dir: str
) -> JobResult:
    """Scan ``root`` recursively and run ``export_file_items`` for the named extracts."""
    layouts = [get_layout(name) for name in extract_names]
    return export_file_items(
        scan_folder(spark, root, layouts),
        Location(spark, root).qualified(),
        output_dir,
        layouts,
    )
