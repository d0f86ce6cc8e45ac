"""Files written directly to shared storage by Spark tasks.

Each task attempt uses unique file names, and a manifest committed by Spark lists the files from successful
attempts. Readers only use the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InputError
from cohortloom.llm.tasks import (
    dropping_shuffle_files,
    map_batches,
    get_shuffle_partitions,
)
from cohortloom.storage import Location, escape_glob

MANIFEST = "manifest.parquet"

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TaskFolder:
    """A directory accessible from Python workers. ``uri`` includes a scheme, so it resolves the same on every node."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "TaskFolder":
        scheme, _, rest = Location(spark, path).qualified().partition(":")
        return cls(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}")

    def create(self, name: str) -> pa.NativeFile:
        fs, path = self._place
        fs.create_dir(path)
        return fs.open_output_stream(f"{path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self._place
        return fs.open_input_file(f"{path}/{name}")

    def scratch_file(self) -> tuple[str, Callable[[], None]]:
        """Return a unique temporary file name and a callback that deletes the file. The caller creates the file."""
        fs, path = self._place
        name = f"scratch-{uuid.uuid4().hex}"
        return name, lambda: fs.delete_file(f"{path}/{name}")

    @cached_property
    def _place(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)


def part_name(file_index: int, suffix: str) -> str:
    """Return a part file name for this task attempt. Names sort by partition and then by ``file_index``."""
    context = TaskContext.get()
    return f"shard-{context.partitionId():08d}-{file_index:06d}-{context.taskAttemptId()}{suffix}"


def write_files(
    df: DataFrame,
    path: str,
    write_partition: Callable[[TaskFolder, Iterator[pa.RecordBatch]], Iterator],
    schema: str,
) -> None:
    """Write to the new or empty directory ``path``. ``write_partition`` writes a task's files and yields manifest rows."""
    spark = df.sparkSession
    require_empty_directory(spark, path)
    folder = TaskFolder.at(spark, path)
    with dropping_shuffle_files(spark):
        map_batches(
            df, lambda batches: write_partition(folder, batches), schema
        ).write.parquet(f"{path}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(path)}/{MANIFEST}")


def repartition_manifest(manifest_df: DataFrame) -> DataFrame:
    """Repartition the manifest across tasks. It is so small that Spark would otherwise process it in a single task."""
    return manifest_df.repartition(get_shuffle_partitions(manifest_df))


def require_empty_directory(spark: SparkSession, path: str) -> None:
    if Location(spark, path).names():
        raise InputError(f"{path} is not empty; choose a new folder")
