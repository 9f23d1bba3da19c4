"""A versioned Parquet table with atomic writes.

Each write goes to its own directory and is committed only once Spark creates the ``_SUCCESS`` marker. Partial
writes are therefore never visible, even on object stores. Files are never overwritten or deleted.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum.operators.joins import broadcast_if_small
from rostrum.sources.files import glob_paths, get_size_bytes

_FULL, _CHANGES = "full", "changes"


class _Write(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table consisting of the latest full snapshot in ``folder`` and subsequent deltas.

    A delta row replaces the row with the same non-null ``keys``; without keys, deltas are appended. Rows
    that fail the SQL predicate ``live`` are treated as deleted. After ``compact_every`` deltas the table is
    compacted into a new snapshot, which bounds read amplification.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    live: str = "true"
    compact_every: int = 16

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted({commit.version for commit in self._writes()})

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table contents with ``rows``. Idempotent per version."""
        self._write(rows, version, _FULL)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, which must contain at most one row per key. Idempotent per version."""
        self._write(rows, version, _CHANGES)
        if self.keys and len(self._current()[1]) >= self.compact_every:
            self.replace(self.read(), max(self.versions()))

    def upserted(self, versions: Container[int]) -> DataFrame:
        """Return the rows upserted in the given versions."""
        return self._load(
            [
                commit
                for commit in self._writes()
                if commit.kind == _CHANGES and commit.version in versions
            ]
        )

    def backlog(self) -> tuple[int, int, int]:
        """Return ``(delta count, delta bytes, snapshot bytes)`` for the latest snapshot and subsequent deltas."""
        snapshot, deltas = self._current()
        sizes = (
            sum(get_size_bytes(self.spark, commit.path) for commit in commits)
            for commits in (deltas, snapshot)
        )
        return len(deltas), *sizes

    def original(self) -> DataFrame:
        """Return the rows of the first commit."""
        return self._load(self._writes()[:1])

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``only``. Only delta rows are shuffled."""
        snapshot, deltas = self._current()
        if not self.keys or not (snapshot or deltas):
            # Only snapshots have partition directories, so snapshots and deltas need separate scans.
            combined_df = (
                self._load(snapshot).union(self._load(deltas))
                if snapshot and deltas
                else self._load(snapshot + deltas)
            )
            return combined_df.filter(self.live)

        keys = list(self.keys)
        requested_keys = None if only is None else broadcast_if_small(only.select(keys))

        def load_filtered(commits: list[_Write]) -> DataFrame:
            df = self._load(commits)
            return (
                df
                if requested_keys is None
                else df.join(requested_keys, keys, "left_semi").select(df.columns)
            )

        if not deltas:
            return load_filtered(snapshot).filter(self.live)
        merged_df = self._last_per_key([load_filtered([commit]) for commit in deltas])
        if snapshot:
            changed_keys = broadcast_if_small(load_filtered(deltas).select(keys))
            merged_df = merged_df.unionByName(
                load_filtered(snapshot).join(changed_keys, keys, "left_anti")
            )
        return merged_df.filter(self.live)

    def _last_per_key(self, delta_dfs: list[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        indexed_dfs = [
            df.withColumns({"_row": F.struct("*"), "_order": F.lit(i)})
            for i, df in enumerate(delta_dfs)
        ]
        latest_df = (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(*self.keys)
            .agg(F.max_by("_row", "_order").alias("_row"))
        )
        return latest_df.select("_row.*")

    def _writes(self) -> list[_Write]:
        commits = []
        for marker in glob_paths(
            self.spark, f"{self.folder}/[0-9]*-{{{_FULL},{_CHANGES}}}-*/_SUCCESS"
        ):
            path = marker.rpartition("/")[0]
            version, kind, _ = path.rpartition("/")[2].split("-")
            commits.append(_Write(int(version), kind, path))
        return sorted(commits)

    def _current(self) -> tuple[list[_Write], list[_Write]]:
        """Return the latest snapshot, if any, and the deltas committed after it."""
        commits = self._writes()
        snapshot = [commit for commit in commits if commit.kind == _FULL][-1:]
        return snapshot, [
            commit
            for commit in commits
            if not snapshot or commit.version > snapshot[0].version
        ]

    def _load(self, commits: list[_Write]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*(commit.path for commit in commits))
            .select(self.schema.names)
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        if any(commit[:2] == (version, kind) for commit in self._writes()):
            return
        (
            rows.select(self.schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*(self.partition_by if kind == _FULL else ()))
            .parquet(f"{self.folder}/{version:010d}-{kind}-{uuid.uuid4().hex}")
        )
