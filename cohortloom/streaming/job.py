"""Base class for streaming jobs, covering sources, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cohortloom.operators.deliveries import split_delivery_batches
from cohortloom.workspace import is_local_mode, new_scratch_path

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that reads from a landing directory and stores its checkpoint and tables in ``folder``.

    Deliveries land as Parquet with the job's ``schema``. Stage each one elsewhere and move its directory in, so
    no micro-batch reads a partial file. A backlog is processed oldest first, ``batch_bytes`` per micro-batch.
    """

    schema: str
    output_mode = "append"
    batch_bytes: int | None = 256 << 30

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def reader(self) -> DataStreamReader:
        """Return a stream reader that discovers files recursively.

        ``maxFileAge`` is raised because Spark by default ignores files over a week older than the newest one,
        which could skip moved-in files.
        """
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return (
            reader.option("maxBytesPerTrigger", self.batch_bytes)
            if self.batch_bytes
            else reader
        )

    def source(self, landing: str) -> DataFrame:
        return self.reader().parquet(landing)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark replays an interrupted batch on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, landing: str, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``; without one, stop when caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(self.source(landing))
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _with_default_conf(self.spark, _stream_defaults(self.spark)):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, landing: str) -> None:
        """Process all files that have landed since the last run."""
        self.start(landing).awaitTermination()

    def replay(
        self, history: DataFrame, n_batches: int = 3, landing: str | None = None
    ) -> DataFrame:
        """Replay a historical extract in delivery order, one batch at a time, and return the job's output.

        To backfill a new job, pass the ``landing`` directory that it will keep reading from.
        """
        landing = landing or new_scratch_path(self.spark, "landing")
        for index, batch_df in enumerate(split_delivery_batches(history, n_batches)):
            batch_df.write.parquet(f"{landing}/history-{index}")
            self.catch_up(landing)
        return self.read()


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config: RocksDB state and, in local mode, one shuffle partition per core.

    Streams never coalesce partitions, and Spark's default of 200 state stores would overload a single machine.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        _ROCKSDB_STATE_CONF | local_conf
        if is_local_mode(spark)
        else _ROCKSDB_STATE_CONF
    )


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
