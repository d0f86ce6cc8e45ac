"""Streaming aggregations for visit cohorts and laboratory statistics.

Each micro-batch emits the updated totals for its keys. Upserting totals rather than increments makes
batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cohortloom.layouts import ENCOUNTERS, LABS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import filter_min_year
from cohortloom.operators.measurements import extract_measurements
from cohortloom.operators.summaries import period_stats
from cohortloom.plans.cohorts.visits import MIN_REGULAR_VISITS, filter_clinic_visits
from cohortloom.sources.stored import UpsertTable
from cohortloom.streaming.job import StreamJob


class _RunningTotalsJob(StreamJob):
    keys: tuple[str, ...]
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, concepts: Concepts):
        super().__init__(spark, folder)
        self.concepts = concepts
        self.table = UpsertTable(spark, f"{folder}/totals", self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class VisitCohorts(_RunningTotalsJob):
    """Tracks each subject's visit count, two-or-more-visits flag and latest visit date at the listed clinics."""

    schema = ENCOUNTERS.delivery_schema
    keys = ("empi",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_clinic_visits(stream_df, self.concepts)
            .groupBy("empi")
            .agg(
                count("*").alias("n_visits"),
                (count("*") >= MIN_REGULAR_VISITS).alias("two_or_more"),
                F.max(ENCOUNTERS.time()).alias("last_visit_date"),
            )
        )


class PeriodStatistics(_RunningTotalsJob):
    """Tracks laboratory result statistics per measurement, subject and period, from the first study year onward."""

    schema = LABS.delivery_schema
    keys = ("concept", "empi", "period")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        results = filter_min_year(
            extract_measurements(stream_df, LABS, self.concepts), "measured_at"
        )
        return period_stats(results, "measured_at", "value", by=["concept"])
