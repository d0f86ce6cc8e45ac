"""Readers for variable files: CSV analysis inputs with one variable per file, named ``<label>_<anything>``.

All files are read in a single scan, but each is parsed using its own header. Large files are split across tasks.
"""

import csv
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_replace, size, when

from cohortloom.errors import InputError
from cohortloom.functions.logic import any_of, holds
from cohortloom.functions.numbers import to_number
from cohortloom.functions.text import strip
from cohortloom.operators.frames import add_pushdown_barrier, create_small_table
from cohortloom.operators.joins import join_details
from cohortloom.sources.manifests import (
    map_paths_concurrently,
    iter_listed_paths,
    read_first_lines,
    read_manifests,
)
from cohortloom.sources.quoted import field_text, read_records, split_fields
from cohortloom.storage import Location

# Columns to read. Header matching ignores case, order and surrounding whitespace.
NUMERIC_COLUMNS = {"dt_yr": "int", "dt_diff": "double", "resultval": "double"}
COLUMNS = ("empi", *NUMERIC_COLUMNS, "remark")


class FileStatus(NamedTuple):
    """A file's load status: loaded, rejected (``lacking`` lists the absent columns), or missing (also if empty)."""

    file_path: str
    status: str
    lacking: str | None = None


@dataclass(frozen=True)
class VariableFiles:
    """What came of reading some variable files."""

    records: DataFrame
    """``file_path``, ``COLUMNS``, the raw ``record``, and its ``problem``: ragged, unreadable or null."""
    files: Sequence[FileStatus]

    @property
    def rows(self) -> DataFrame:
        """``file_path``, trimmed ``empi`` and ``NUMERIC_COLUMNS``. Missing or unparseable numbers are null."""
        well_formed = self.records.filter(~col("problem").eqNullSafe("ragged"))
        return well_formed.select(
            "file_path", strip("empi").alias("empi"), *NUMERIC_COLUMNS
        )

    @property
    def ragged(self) -> DataFrame:
        """``file_path`` and raw text of records with an unclosed quote or a different field count than the header."""
        return self.records.filter(col("problem") == "ragged").select(
            "file_path", "record"
        )


def open_variable_files(
    spark: SparkSession,
    paths: Iterable[str],
    root: str | None = None,
    required_cols: Sequence[str] = ("empi",),
) -> VariableFiles:
    """Read files, or directories of part files exported by this library, that contain all ``required_cols``.

    Duplicate paths are read once, and ``file_path`` is relative to ``root`` if one is given.
    Blank lines and repeated headers are skipped. A record is flagged as unreadable if a non-empty numeric field
    cannot be parsed.
    """
    files_by_path = dict(
        map_paths_concurrently(spark, dict.fromkeys(paths), Location.data_files)
    )
    headers = dict(
        read_first_lines(
            spark, {file: None for files in files_by_path.values() for file in files}
        )
    )
    statuses = [
        FileStatus(path, "missing")
        for path, files in files_by_path.items()
        if not headers.keys() & files
    ]
    specs = []
    for path, header in headers.items():
        names = [
            name.strip().lower()
            for name in next(csv.reader(header.splitlines(), skipinitialspace=True), [])
        ]
        if missing_cols := [name for name in required_cols if name not in names]:
            statuses.append(FileStatus(path, "rejected", ", ".join(missing_cols)))
        else:
            statuses.append(FileStatus(path, "loaded"))
            col_indices = [
                names.index(name) if name in names else -1 for name in COLUMNS
            ]
            specs.append((path, header, len(names), col_indices))

    layouts = create_small_table(
        spark,
        specs,
        file_path="string",
        header="string",
        width="int",
        places="array<int>",
    )
    records = _parse_records(read_records(spark, [path for path, *_ in specs]), layouts)
    prefix = re.escape(Location(spark, root).qualified() + "/") if root else ""
    file_path = regexp_replace("file_path", rf"^{prefix}|/part-\d[^/]*$", "")
    return VariableFiles(records.withColumn("file_path", file_path), statuses)


def read_variable_files(
    spark: SparkSession, paths: Iterable[str], root: str | None = None
) -> VariableFiles:
    """Like ``open_variable_files``, but raise if a file is rejected or does not exist, or there is nothing to read."""
    result = open_variable_files(spark, paths, root)
    for path, status, _ in result.files:
        if status == "rejected":
            raise InputError(f"variable file {path} has no EMPI column")
        if status == "missing" and not Location(spark, path).exists():
            raise InputError(f"variable file {path} does not exist")
    if all(file.status == "missing" for file in result.files):
        raise InputError("there is no variable file to read")
    return result


def read_listed_variables(
    spark: SparkSession,
    manifests: Sequence[str],
    root: str | None = None,
    containing: Sequence[str] = (),
) -> VariableFiles:
    """Read the variable files in ``manifests``, optionally only paths with one of the ``containing`` substrings."""
    entries = read_manifests(spark, manifests, root)
    if containing:
        entries = entries.filter(any_of(map(col("file_path").contains, containing)))
    return read_variable_files(spark, iter_listed_paths(entries), root)


def _parse_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse records using each file's ``header``, field count (``width``) and ``COLUMNS`` indices (``places``)."""
    data = join_details(records, layouts, ["file_path"], "inner").filter(
        ~strip("record").isin("", col("header"))
    )
    split = add_pushdown_barrier(
        data.withColumn("fields", split_fields("record")), "fields"
    )
    texts = {
        name: field_text(get("fields", col("places")[index]))
        for index, name in enumerate(COLUMNS)
    }
    numbers = {f"{name}_number": to_number(name) for name in NUMERIC_COLUMNS}
    parsed = add_pushdown_barrier(
        add_pushdown_barrier(split.withColumns(texts), *COLUMNS).withColumns(numbers),
        *numbers,
    )

    parse_failed = any_of(
        col(name).isNotNull() & col(f"{name}_number").isNull()
        for name in NUMERIC_COLUMNS
    )
    problem = when(~holds(size("fields") == col("width")), "ragged").when(
        parse_failed, "unreadable"
    )
    typed_cols = {
        name: col(f"{name}_number").try_cast(dtype)
        for name, dtype in NUMERIC_COLUMNS.items()
    }
    return parsed.withColumns({"problem": problem, **typed_cols}).select(
        "file_path", *COLUMNS, "record", "problem"
    )
