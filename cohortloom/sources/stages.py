"""Checkpoint a multi-stage job so that it can resume after the last completed stage."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from cohortloom.storage import Location


class CheckpointedStages:
    """Sequential stages under one folder, each given a completion marker only after its write succeeds.

    Each marker starts with the previous stage's marker, so a stage also reruns if its input was rebuilt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._history = ""
        self.ran: list[str] = []

    def run(self, name: str, write: Callable[[str], object]) -> str:
        """Call ``write`` with the stage's path unless the stage is already complete, and return that path."""
        path = f"{self._folder}/{name}"
        marker = Location(self._spark, f"{path}/_FINISHED")
        history = marker.read_text() if marker.exists() else ""
        if not (
            history.startswith(f"{self._history}{name} ") and history.endswith("\n")
        ):
            write(path)
            history = f"{self._history}{name} {uuid.uuid4().hex}\n"
            marker.write_text(history)
            self.ran.append(name)
        self._history = history
        return path
