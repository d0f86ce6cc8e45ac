"""Incrementally refresh a persisted diabetes status table from new deliveries.

Counts, maxima and first-event timestamps are mergeable aggregates. The table stores them with each status, so a
refresh never rereads old extract rows. Late-arriving data can change a first-event timestamp, so all periods of
the affected subjects are reclassified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from cohortloom.errors import InputError
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack, union_tables
from cohortloom.operators.panels import PANEL_KEYS
from cohortloom.plans.diabetes.evidence import (
    derive_rule_inputs,
    aggregate_period_totals,
    require_concepts,
)
from cohortloom.plans.diabetes.status import STATUS_COLUMNS, classify
from cohortloom.sources.stored import UpsertTable
from cohortloom.sources.study import ClinicalRecords
from cohortloom.workspace import materialize

# Aggregate function that merges each column's stored and incoming values.
_MERGE_AGGREGATES = {
    "t1drx_count": F.sum,
    "t2drx_count": F.sum,
    "t1ddx_count": F.sum,
    "t2ddx_count": F.sum,
    "physcndia_sum": F.sum,
    "hba1c_max": F.max,
    "t1drxdt_min": F.min,
    "t2drxdt_min": F.min,
    "t1ddxdt_min": F.min,
    "t2ddxdt_min": F.min,
}


class StatusTable:
    """Diabetes status table persisted at ``path``. Rebuild it whenever the concepts change."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, PANEL_KEYS)

    def read(self) -> DataFrame:
        """Return the same rows as ``compute_period_status`` over all deliveries applied so far."""
        return self._table.read().select(*STATUS_COLUMNS)

    def refresh(self, records: ClinicalRecords, concepts: Concepts) -> DataFrame:
        """Apply complete deliveries and return the periods that are new or whose status or reason changed.

        A delivery is identified by its table and ``delivered_at``. Previously applied deliveries are skipped, so reruns
        are idempotent. If such a delivery's rows have changed, ``InputError`` is raised and the table is not modified.
        """
        require_concepts(concepts)
        applied = self._table.ledger()
        ledger = _extend_delivery_ledger(records, applied)
        pending = {
            table: _filter_unapplied_deliveries(df, table, applied)
            for table, df in records._asdict().items()
        }
        totals = aggregate_period_totals(ClinicalRecords(**pending), concepts).select(
            *PANEL_KEYS,
            *_MERGE_AGGREGATES,
            lit(None).cast("double").alias("old_t2dcase"),
            lit(None).cast("int").alias("old_reason"),
        )
        if applied is not None:
            totals = self._add_stored(materialize(totals, "new-totals"))

        updated = materialize(classify(derive_rule_inputs(totals)), "updated-status")
        self._table.merge(updated.drop("old_t2dcase", "old_reason"), ledger)
        changes = updated.select(
            *PANEL_KEYS,
            "old_t2dcase",
            "old_reason",
            col("t2dcase").alias("new_t2dcase"),
            col("suspicious_unknown").alias("new_reason"),
        )
        return changes.filter(
            "NOT (old_t2dcase <=> new_t2dcase AND old_reason <=> new_reason)"
        )

    def _add_stored(self, totals: DataFrame) -> DataFrame:
        stored = self._table.look_up(totals.select("empi"))
        stored = stored.withColumnsRenamed(
            {"t2dcase": "old_t2dcase", "suspicious_unknown": "old_reason"}
        )
        agg_funcs = {**_MERGE_AGGREGATES, "old_t2dcase": F.max, "old_reason": F.max}
        grouped = stack([totals, stored]).groupBy(*PANEL_KEYS)
        return grouped.agg(
            *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
        )


def _extend_delivery_ledger(
    records: ClinicalRecords, applied: DataFrame | None
) -> DataFrame:
    """Return the applied and incoming deliveries, each with a row count and an order-independent checksum."""

    def summarize_deliveries(df: DataFrame) -> DataFrame:
        row_hash = xxhash64(to_json(struct(*sorted(df.columns)))).cast("decimal(28, 0)")
        return df.groupBy("delivered_at").agg(
            count("*").alias("n_rows"), F.sum(row_hash).alias("digest")
        )

    incoming = union_tables(
        {table: summarize_deliveries(df) for table, df in records._asdict().items()}
    )
    if applied is None:
        return incoming
    ledger = materialize(stack([incoming, applied]).distinct(), "ledger")
    if (
        conflict := ledger.groupBy("source_table", "delivered_at")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise InputError(
            f"the {conflict.source_table} delivery of {conflict.delivered_at} was applied with other rows; "
            "give further rows a time of their own, or build a new table"
        )
    return ledger


def _filter_unapplied_deliveries(
    df: DataFrame, table: str, applied: DataFrame | None
) -> DataFrame:
    if applied is None:
        return df
    table_ledger = applied.filter(col("source_table") == table)
    return df.join(
        table_ledger,
        df["delivered_at"].eqNullSafe(table_ledger["delivered_at"]),
        "left_anti",
    )
