"""Streaming deduplication of prescriptions across overlapping deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from cohortloom.layouts import MEDICATIONS
from cohortloom.sources.stored import AppendTable
from cohortloom.streaming.job import StreamJob


class NewPrescriptions(StreamJob):
    """Deduplicates prescriptions by exact text match and records the first delivery time of each.

    ``dropDuplicates`` would keep an arbitrary row when one micro-batch spans several deliveries. An
    aggregation keeps the earliest, and a prescription is new if it has appeared in only one micro-batch.
    """

    schema = MEDICATIONS.delivery_schema
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/prescriptions")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the checkpointed micro-batch start time, so it is stable across replays.
        timestamped = stream_df.withColumn("batch_time", current_timestamp())
        deduplicated = timestamped.groupBy(*MEDICATIONS.columns).agg(
            F.min("delivered_at").alias("first_delivered_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return deduplicated.filter("is_new").drop("is_new")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
