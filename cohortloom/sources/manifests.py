"""Read manifests: text files that list an extract's files, one path per line.

A *listing* is a table with a ``file_path`` and the sort key ``listed_at`` for each entry, including duplicates.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, regexp_extract, struct

from cohortloom.errors import InputError
from cohortloom.functions.text import WHITESPACE
from cohortloom.operators.frames import create_small_table, stack, add_constant_columns
from cohortloom.sources.lines import parse_list_entries, read_lines
from cohortloom.storage import Location, under
from cohortloom.workspace import materialize

T = TypeVar("T")

_PARALLEL_LOOKUPS, _LOOKUPS_AT_ONCE = 32, 1024
_FOLDER_AND_NAME_PATTERN = r"(?s)\A(.*/)?([^/]+)/*\z"


def read_manifests(
    spark: SparkSession, manifests: Sequence[str], root: str | None = None
) -> DataFrame:
    """Read manifests of any size into a listing, qualifying paths to match Spark's source file paths.

    Relative entries are resolved against ``root``, which defaults to the working directory.
    """
    for manifest in manifests:
        if not Location(spark, manifest).exists():
            raise InputError(f"manifest {manifest} does not exist")
    lines = stack(
        add_constant_columns(read_lines(spark, [manifest]), manifest=index)
        for index, manifest in enumerate(manifests)
    )
    indexed_lines = lines.withColumn(
        "listed_at", struct("manifest", "file_path", "block", "position")
    )
    folder, name = (
        regexp_extract("entry", _FOLDER_AND_NAME_PATTERN, group) for group in (1, 2)
    )
    entries = parse_list_entries(
        indexed_lines, "line_text", "entry", keep=["listed_at"]
    )
    entries = materialize(
        entries.select("listed_at", folder.alias("folder"), name.alias("name")),
        "listing",
    )

    raw_folders = [row.folder for row in entries.select("folder").distinct().collect()]
    prefixes = [
        (
            raw_folder,
            Location(spark, under(root, raw_folder) or ".").qualified().rstrip("/")
            + "/",
        )
        for raw_folder in raw_folders
    ]
    resolved = entries.join(
        create_small_table(spark, prefixes, folder="string", prefix="string"), "folder"
    )
    return resolved.select(concat("prefix", "name").alias("file_path"), "listed_at")


def iter_listed_paths(listing: DataFrame) -> Iterator[str]:
    """Iterate over a listing's paths in order on the driver, since Spark's readers need them as a list."""
    return (row.file_path for row in listing.select("file_path").toLocalIterator())


def map_paths_concurrently(
    spark: SparkSession, paths: Iterable[str], func: Callable[[Location], T]
) -> Iterator[tuple[str, T]]:
    """Apply ``func`` to each path's ``Location`` in a thread pool, yielding ``(path, result)`` in input order."""
    paths = iter(paths)
    with ThreadPoolExecutor(_PARALLEL_LOOKUPS) as pool:
        while batch := list(islice(paths, _LOOKUPS_AT_ONCE)):
            yield from zip(
                batch, pool.map(lambda path: func(Location(spark, path)), batch)
            )


def read_first_lines(
    spark: SparkSession, paths: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield the path and stripped first line of each non-empty file, skipping all other paths.

    This avoids a Spark job, because a scan would read every block of a file to find the first one.
    """
    lines = map_paths_concurrently(spark, paths, Location.first_line)
    return ((path, line.strip(WHITESPACE)) for path, line in lines if line is not None)


def read_listed_files(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read each existing listed file once, returning the lines table and a table of first lines."""
    spark = listing.sparkSession
    first_lines = list(
        read_first_lines(
            spark, iter_listed_paths(listing.select("file_path").distinct())
        )
    )
    lines = read_lines(spark, [path for path, _ in first_lines])
    return lines, create_small_table(
        spark, first_lines, file_path="string", line_text="string"
    )
