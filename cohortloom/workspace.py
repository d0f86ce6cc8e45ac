"""Scratch space on shared storage, for intermediate tables that must survive the loss of an executor."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InputError
from cohortloom.storage import ManagedFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return _new_scratch_folder(spark, label).path


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so the table is broadcast if and
    only if it is small. Downstream filters on ``partition_by`` benefit from partition pruning.
    """
    materialized_df = _write_and_reload(
        df, new_scratch_path(df.sparkSession, label), partition_by
    )
    return materialized_df.select(*df.columns) if partition_by else materialized_df


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, invalidating any DataFrames that read them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


class IterationCheckpoints:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self, label: str):
        self._label = label
        self._latest: ManagedFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, _new_scratch_folder(
            state.sparkSession, self._label
        )
        checkpointed_df = _write_and_reload(state, self._latest.path)
        if previous:
            previous.remove()
        return checkpointed_df


def _new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"cohortloom-{label}")
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
