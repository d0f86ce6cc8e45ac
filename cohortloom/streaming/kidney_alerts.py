"""Streaming alerts for persistently low kidney function (eGFR)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from cohortloom.functions.times import full_days_between
from cohortloom.layouts import LABS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.frames import stack
from cohortloom.operators.measurements import extract_measurements
from cohortloom.plans.phenotypes.filtration import (
    MIN_PERSISTENCE_DAYS,
    explode_below_thresholds,
)
from cohortloom.sources.stored import AppendTable, UpsertTable
from cohortloom.streaming.job import StreamJob
from cohortloom.workspace import materialize, temporary_scratch

_KEYS = ["empi", "egfr_limit"]


class KidneyAlerts(StreamJob):
    """Emits one alert per subject and threshold, at the first delivery by which low results span 30 days.

    A custom stateful operator would send all of a subject's rows to one task. Instead, each micro-batch is aggregated
    to one row per subject, threshold and delivery, then combined with the state stored in the ``watch`` table.
    """

    schema = LABS.delivery_schema
    # An alert reports the span of all results up to its delivery, so a delivery must not be split across batches.
    batch_bytes = None

    def __init__(self, spark: SparkSession, folder: str, concepts: Concepts):
        super().__init__(spark, folder)
        self.concepts = concepts
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self.watch = UpsertTable(spark, f"{folder}/watch", _KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        results = drop_missing(
            extract_measurements(stream_df, LABS, self.concepts, ["egfr"]),
            "measured_at",
            "value",
        )
        return explode_below_thresholds(results, "value").select(
            *_KEYS, "delivered_at", "measured_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        low_spans = batch_df.groupBy(*_KEYS, "delivered_at").agg(
            F.min("measured_at").alias("first_low"),
            F.max("measured_at").alias("last_low"),
            lit(None).cast("timestamp_ntz").alias("alerted_at"),
        )
        with temporary_scratch():
            states = self._advance(materialize(low_spans, "low-results"))
            # Write alerts first. If the job fails between the writes, the replay skips them and updates the state.
            self.alerts.append(states.filter(col("alerted_at").isNotNull()), batch_id)
            self.watch.merge(states)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _advance(self, low_spans: DataFrame) -> DataFrame:
        """Return the updated state for each subject and threshold in the batch that has no previous alert."""
        if self.watch.exists():
            low_spans = stack([low_spans, self.watch.look_up(low_spans.select(*_KEYS))])

        # The stored state has a null delivery time, so it sorts first.
        running_window = Window.partitionBy(*_KEYS).orderBy("delivered_at")
        running_spans = low_spans.withColumns(
            {
                "first_low": F.min("first_low").over(running_window),
                "last_low": F.max("last_low").over(running_window),
                "alerted_before": count("alerted_at").over(running_window) > 0,
            }
        ).filter("NOT alerted_before")
        is_persistent = (
            full_days_between("first_low", "last_low") >= MIN_PERSISTENCE_DAYS
        )
        state = struct(
            when(is_persistent, col("delivered_at")).alias("alerted_at"),
            "first_low",
            "last_low",
        )
        new_state = coalesce(
            F.min(when(is_persistent, state)), max_by(state, "delivered_at")
        )
        return (
            running_spans.groupBy(*_KEYS)
            .agg(new_state.alias("state"))
            .select(*_KEYS, "state.*")
        )
