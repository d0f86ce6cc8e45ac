"""Streaming ingestion of laboratory files, filtered to the results of one measurement."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortloom.layouts import LABS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.joins import join_details
from cohortloom.operators.measurements import extract_measurements
from cohortloom.sources.delimited import load_lines, path_matches_extract
from cohortloom.sources.lines import (
    TEXT_READ_OPTIONS,
    archive_to_lines,
    with_position,
    with_source_metadata,
)
from cohortloom.sources.stored import AppendTable
from cohortloom.storage import Location
from cohortloom.streaming.job import StreamJob
from cohortloom.workspace import materialize, temporary_scratch


class LabFileIngest(StreamJob):
    """Appends the concept's rows from each pipe-delimited file that has ``Lab`` in its path.

    ``files`` records every file as loaded or rejected, and ``quarantine`` stores lines with the wrong field count.
    """

    schema = "value string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        concepts: Concepts,
        concept: str = "hba1c",
    ):
        super().__init__(spark, folder)
        concepts.require([concept], LABS.table)
        self.concepts, self.concept = concepts, concept
        self.results = AppendTable(spark, f"{folder}/results")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.files = AppendTable(spark, f"{folder}/files")

    def source(self, landing: str) -> DataFrame:
        lines = with_source_metadata(
            self.reader().options(**TEXT_READ_OPTIONS).text(landing)
        )
        return lines.filter(
            path_matches_extract(LABS, Location(self.spark, landing).qualified())
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        """Convert the micro-batch to a lines table."""
        return with_position(batch_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            load = load_lines(self.lines_of(batch_df), LABS)
            load = replace(load, routed=materialize(load.routed, "landed-lines"))
            results = extract_measurements(
                load.rows, LABS, self.concepts, [self.concept]
            )
            number = col("value").alias("result_number")
            self.files.append(load.files, batch_id)
            self.quarantine.append(load.quarantine, batch_id)
            self.results.append(
                results.select(
                    "empi", "measured_at", "group_id", "result_value", number
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.results.read()


class ArchivedLabFileIngest(LabFileIngest):
    """``LabFileIngest`` for files that arrive as rows of a line archive, with paths under ``landing/``."""

    schema = (
        "file_path string, line_no long, line_text string, delivered_at timestamp_ntz"
    )
    # A file's lines may span several archive files and must be in the same micro-batch as their header.
    batch_bytes = None

    def source(self, landing: str) -> DataFrame:
        return (
            self.reader().parquet(landing).filter(path_matches_extract(LABS, "landing"))
        )

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        return archive_to_lines(batch_df)

    def replay(
        self, history: DataFrame, n_batches: int = 3, landing: str | None = None
    ) -> DataFrame:
        """Replay each file in a single batch, using the latest delivery time of its lines."""
        history = history.filter(path_matches_extract(LABS, "landing"))
        arrivals = history.groupBy("file_path").agg(
            F.max("delivered_at").alias("delivered_at")
        )
        whole_files = join_details(
            history.drop("delivered_at"),
            materialize(arrivals, "file-arrivals"),
            ["file_path"],
        )
        return super().replay(whole_files, n_batches, landing)
