"""Access to a study's tables, read from a Parquet directory or supplied as DataFrames."""

import copy
import datetime as dt
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cohortloom.errors import InputError
from cohortloom.layouts import ALL_LAYOUTS, LABS, Layout, get_layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import within_years
from cohortloom.operators.joins import semi_join
from cohortloom.operators.membership import fits_broadcast
from cohortloom.sources.lines import parse_list_entries
from cohortloom.sources.tables import FILED_YEAR, read_bucketed_by_subject, read_table
from cohortloom.workspace import materialize

AUXILIARY_TABLES = ("concept_terms", "cohort_lists", "variable_rows", "extract_lines")
STUDY_TABLES = (*(layout.table for layout in ALL_LAYOUTS), *AUXILIARY_TABLES)


class ClinicalRecords(NamedTuple):
    """The four extracts from which diseases and exposures are derived."""

    vitals: DataFrame
    labs: DataFrame
    medications: DataFrame
    diagnoses: DataFrame

    def excerpt(self, members: DataFrame, concepts: Concepts) -> "ClinicalRecords":
        """Materialize the members' rows that may match a concept, so analyses share one scan of each extract.

        ``result_text`` is large and unused by analyses, so it is dropped unless a concept matches on it.
        """
        drop_cols = (
            []
            if (LABS.table, "result_text") in concepts.terms_by_column()
            else ["result_text"]
        )
        candidates = {
            table: concepts.candidates(df, table).drop(*drop_cols)
            for table, df in self._asdict().items()
        }
        return ClinicalRecords(
            *(
                materialize(semi_join(df, members), table)
                for table, df in candidates.items()
            )
        )


class StudyData:
    """Study tables by name: ``study["labs"]`` returns the supplied DataFrame, or else ``<folder>/labs.parquet``.

    Dates matching one of ``date_formats`` are normalized on read, so jobs do not treat those rows as undated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        /,
        date_formats: Sequence[str] = (),
        **tables: DataFrame,
    ):
        self.spark = spark
        self._folder = folder
        self._date_formats = date_formats
        self._tables = tables
        self._given = set(tables)
        self._bounds: tuple[dt.date | None, dt.date | None] = None, None

    def __getitem__(self, table: str) -> DataFrame:
        return self._with_standard_dates(self.as_delivered(table), table)

    def as_delivered(self, table: str) -> DataFrame:
        """Return the table without normalizing its dates."""
        return self._open(table).drop("row_order")

    def in_file_order(self, table: str) -> DataFrame:
        """Return the table with ``row_order``, a sort key for each row's position in the source files."""
        df = self._open(table)
        if "row_order" not in df.columns:
            df = df.withColumn(
                "row_order", struct("_metadata.file_path", "_metadata.row_index")
            )
        return self._with_standard_dates(df, table)

    def by_subject(self, table: str) -> DataFrame:
        """Return the same rows as ``study[table]``, using the subject-bucketed copy if an up-to-date one exists."""
        if self._folder and table not in self._given:
            paths = (
                f"{self._folder}/{table}.{suffix}"
                for suffix in ("by_subject", "parquet")
            )
            if bucketed := read_bucketed_by_subject(self.spark, *paths):
                return self._with_standard_dates(bucketed, table)
        return self[table]

    def during(self, start: dt.date | None, end: dt.date | None) -> "StudyData":
        """Return a copy that prunes partitions to the date range. Callers must still filter by event time.

        Ingested tables skip the partitions of other years and of undated rows. Pruning is disabled when
        ``date_formats`` is set, since a row's parsed year may then differ from its partition year.
        """
        bounded = copy.copy(self)
        if not self._date_formats:
            bounded._bounds = start, end
        return bounded

    def extracts(self, layouts: Iterable[Layout]) -> dict[str, DataFrame]:
        return {layout.table: self[layout.table] for layout in layouts}

    @property
    def records(self) -> ClinicalRecords:
        return ClinicalRecords(*(self[table] for table in ClinicalRecords._fields))

    @property
    def ordered_records(self) -> ClinicalRecords:
        return ClinicalRecords(
            *(self.in_file_order(table) for table in ClinicalRecords._fields)
        )

    @cached_property
    def concepts(self) -> Concepts:
        return Concepts.from_table(self["concept_terms"])

    def members(self, cohort: str) -> DataFrame:
        """Return the ``empi`` values in a cohort's ID list, for use with ``semi_join``.

        Spark broadcasts a small list to filter at scan time, but estimates its size from the whole ``cohort_lists``
        table. The list is therefore materialized separately unless that table is small enough to broadcast.
        """
        cohort_lists = self["cohort_lists"]
        member_ids = parse_list_entries(
            cohort_lists.filter(col("cohort") == cohort), "listed_id", "empi"
        )
        return (
            member_ids
            if fits_broadcast(member_ids)
            else materialize(member_ids.distinct(), "members")
        )

    def _open(self, table: str) -> DataFrame:
        if table not in self._tables:
            if self._folder is None:
                raise InputError(
                    f"table {table} is needed, but neither it nor a data folder was given"
                )
            self._tables[table] = read_table(
                self.spark, f"{self._folder}/{table}.parquet"
            )
        df = self._tables[table]
        if FILED_YEAR in df.columns:
            return df.filter(within_years(col(FILED_YEAR), *self._bounds)).drop(
                FILED_YEAR
            )
        return df

    def _with_standard_dates(self, df: DataFrame, table: str) -> DataFrame:
        return get_layout(table, or_new=True).with_standard_dates(
            df, self._date_formats
        )
