"""Versioned Parquet tables maintained by incremental and streaming jobs.

Each change is written to a new version directory, then committed with a marker that lists the table's
active versions. Readers use the latest marker, so a job that fails midway leaves the last committed version
readable. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.errors import InputError
from cohortloom.functions.logic import ColumnOrName, all_of
from cohortloom.operators.ranking import get_max_row_per_key
from cohortloom.storage import Location, escape_glob

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_COMMITTED"

# Deltas count as small while their total size is below this fraction of the oldest version's size.
_SMALL_CHANGE_RATIO = 0.25


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def exists(self) -> bool:
        return bool(self._marker())

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def _all_versions(self) -> list[int]:
        names = Location(self._spark, self.path).names()
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(_VERSION_COLUMN)
        )

    def _marker(self) -> dict:
        """Return the latest commit marker, or an empty dict before the first commit."""
        for version in reversed(self._all_versions()):
            marker = Location(self._spark, f"{self._folder(version)}/{_COMMIT_MARKER}")
            if marker.exists():
                return json.loads(marker.read_text())
        return {}

    def _required_marker(self) -> dict:
        if marker := self._marker():
            return marker
        raise InputError(f"no table has been committed at {self.path}")

    def _scan(self, marker: dict, versions: Sequence[int]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(marker["schema"]).add(_VERSION_COLUMN, "long")
        )
        return reader.option("basePath", self.path).parquet(
            *(escape_glob(self._folder(v)) for v in versions)
        )

    def _write(self, df: DataFrame) -> int:
        """Write a new version and return its number. Directories left by failed attempts are never reused."""
        version = max(self._all_versions(), default=0) + 1
        df.write.parquet(self._folder(version))
        return version

    def _commit(self, marker: dict) -> None:
        temp_marker = Location(
            self._spark,
            f"{self._folder(marker['versions'][-1])}/{_COMMIT_MARKER}.draft",
        )
        temp_marker.write_text(json.dumps(marker))
        temp_marker.rename(_COMMIT_MARKER)


class AppendTable(_VersionedTable):
    """Append-only streaming sink that commits each micro-batch exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it is a replay of the last committed one."""
        marker = self._marker()
        last_batch_id = marker.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise InputError(
                f"{self.path} already holds batch {last_batch_id}; it belongs to another checkpoint"
            )
        if batch_id == last_batch_id:
            # Spark commits streaming state only when the batch is consumed.
            df.write.format("noop").mode("append").save()
        else:
            versions = [*marker.get("versions", []), self._write(df)]
            self._commit(
                {
                    "schema": df.schema.jsonValue(),
                    "versions": versions,
                    "batch_id": batch_id,
                }
            )

    def read(self) -> DataFrame:
        marker = self._required_marker()
        return self._scan(marker, marker["versions"]).drop(_VERSION_COLUMN)


class UpsertTable(_VersionedTable):
    """Merge-on-read table with one row per key: the highest by ``precedence``, or else the last one merged.

    A merge writes only its own batch, so its cost does not grow with the table. Rows are deduplicated
    at read time, and permanently by ``compact``, which runs once the active versions exceed ``max_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[ColumnOrName] = (),
        max_folders: int = 12,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._precedence = precedence
        self._max_folders = max_folders

    def merge(self, df: DataFrame, ledger: DataFrame | None = None) -> None:
        """Upsert rows. Without a ``precedence`` they must be unique by key.

        ``ledger`` is an optional small log of applied changes, committed atomically with the rows.
        """
        marker = self._marker()
        version = self._write(
            get_max_row_per_key(df, self._keys, self._precedence)
            if self._precedence
            else df
        )
        if ledger is not None:
            marker["ledger"] = f"ledger-{version}"
            ledger.write.parquet(f"{self.path}/{marker['ledger']}")
        versions = [*marker.get("versions", []), version]
        self._commit({**marker, "schema": df.schema.jsonValue(), "versions": versions})
        if len(versions) > self._max_folders:
            self.compact(keep_oldest=self._oldest_dominates(versions))

    def read(self) -> DataFrame:
        marker = self._required_marker()
        return self._resolve(marker, marker["versions"])

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which holds some or all of the key columns."""
        marker = self._required_marker()
        return self._winners(
            self._scan(marker, marker["versions"]).join(
                keys_df, keys_df.columns, "left_semi"
            )
        )

    def ledger(self) -> DataFrame | None:
        name = self._marker().get("ledger")
        return (
            self._spark.read.parquet(escape_glob(f"{self.path}/{name}"))
            if name
            else None
        )

    def compact(self, keep_oldest: bool = False) -> None:
        """Compact active versions into one. ``keep_oldest`` avoids rewriting a large base for small deltas."""
        marker = self._required_marker()
        retained_versions = marker["versions"][:1] if keep_oldest else []
        compacted = self._resolve(marker, marker["versions"][len(retained_versions) :])
        self._commit(
            {**marker, "versions": [*retained_versions, self._write(compacted)]}
        )

    def superseded(self) -> list[str]:
        """List older version directories that the latest commit does not reference, for retention cleanup."""
        active_versions = self._required_marker()["versions"]
        return [
            self._folder(v)
            for v in self._all_versions()
            if v < active_versions[-1] and v not in active_versions
        ]

    def _oldest_dominates(self, versions: Sequence[int]) -> bool:
        base_size, *delta_sizes = (
            Location(self._spark, self._folder(v)).size() for v in versions
        )
        return sum(delta_sizes) < base_size * _SMALL_CHANGE_RATIO

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(
            df, self._keys, [*self._precedence, _VERSION_COLUMN]
        ).drop(_VERSION_COLUMN)

    def _resolve(self, marker: dict, versions: Sequence[int]) -> DataFrame:
        """Return the current row per key. If the deltas are small, only the keys they contain are deduplicated."""
        if len(versions) == 1:
            return self._scan(marker, versions).drop(_VERSION_COLUMN)
        if not self._oldest_dominates(versions):
            return self._winners(self._scan(marker, versions))
        base = self._scan(marker, versions[:1])
        deltas = self._scan(marker, versions[1:])
        join_condition = all_of(base[key].eqNullSafe(deltas[key]) for key in self._keys)
        upserted = self._winners(
            base.join(deltas, join_condition, "left_semi").union(deltas)
        )
        return (
            base.join(deltas, join_condition, "left_anti")
            .drop(_VERSION_COLUMN)
            .union(upserted)
        )
