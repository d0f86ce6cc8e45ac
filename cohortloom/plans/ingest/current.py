"""Current-state tables that keep the latest version of each record despite duplicate or late deliveries.

Each upsert keeps the maximum row per key under a total ordering, so merges are idempotent and independent of
delivery order and batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json, when

from cohortloom.layouts import DEMOGRAPHICS, LABS
from cohortloom.operators.frames import select_required
from cohortloom.sources.stored import UpsertTable

CORRECTED, CANCELLED = "C", "Cancelled"


class CurrentDemographics:
    """Latest delivered row per subject, with ties broken by the greatest values in column order."""

    COLUMNS = (*DEMOGRAPHICS.columns, "delivered_at")

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark,
            path,
            ["empi"],
            precedence=["delivered_at", *DEMOGRAPHICS.columns[1:]],
        )

    def merge(self, demographics: DataFrame) -> None:
        self.table.merge(select_required(demographics, self.COLUMNS, "demographics"))

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentLabResults:
    """Latest lab result per subject, test and timestamp, with corrections and cancellations applied.

    Cancellations are stored as tombstones and filtered out on read. Deleting them would let an older,
    late-arriving delivery restore the cancelled result.
    """

    KEYS = ("empi", "test_id", "measured_at")
    VALUES = ("group_id", "result_value", "test_status", "delivered_at")

    def __init__(self, spark: SparkSession, path: str):
        precedence = [
            "delivered_at",
            "corrected",
            "cancelled",
            "result_value",
            "group_id",
            "test_status",
        ]
        self.table = UpsertTable(
            spark, path, [*self.KEYS, "quarantined_row"], precedence
        )

    def merge(self, labs: DataFrame) -> None:
        """Upsert lab results, quarantining rows without a test id or a valid timestamp.

        Quarantined rows are stored in full as JSON under their own key, in the same pass and commit.
        """
        raw_labs = select_required(labs, [*LABS.columns, "delivered_at"], "labs")
        has_null_key = col("test_id").isNull() | col("measured_at").isNull()
        updates = raw_labs.withColumn("measured_at", LABS.time()).select(
            *self.KEYS,
            *self.VALUES,
            col("correction_flag").eqNullSafe(CORRECTED).alias("corrected"),
            col("test_status").eqNullSafe(CANCELLED).alias("cancelled"),
            when(has_null_key, to_json(struct(*raw_labs.columns))).alias(
                "quarantined_row"
            ),
        )
        self.table.merge(updates)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("quarantined_row IS NULL AND NOT cancelled")
            .select(*self.KEYS, *self.VALUES)
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct raw rows quarantined for lacking a test id or a valid timestamp."""
        invalid = self.table.read().filter("quarantined_row IS NOT NULL")
        return invalid.select(
            from_json("quarantined_row", LABS.delivery_schema).alias("row")
        ).select("row.*")
