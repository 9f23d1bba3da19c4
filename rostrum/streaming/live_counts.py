"""Incrementally maintained counts over the current version of every speech."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rostrum.operators.joins import broadcast_if_small
from rostrum.operators.versions import (
    VERSION_COLUMNS,
    as_initial_versions,
    latest_versions,
    filter_newer_versions,
)
from rostrum.schema import FEED_SCHEMA
from rostrum.sources.stored_table import StoredTable
from rostrum.workspace import materialize

# Aggregates speeches into counts, grouped by its own keys plus the given extra columns.
Counter = Callable[[DataFrame, list[str]], DataFrame]


class LiveCounts:
    """A stored table of additive counts, updated incrementally for new, corrected and withdrawn speeches.

    Deliveries are first upserted into a versions table, each with the version it replaces. Each write to that
    table is then applied to the counts: new versions are added and replaced ones are subtracted. Both
    steps are idempotent, so an interruption at any point neither loses nor double-counts a delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        keys: Sequence[str],
        count_fn: Counter,
        exported_speeches: DataFrame,
    ):
        """``count_fn`` reads the speech ``columns``; ``exported_speeches`` is the snapshot that predates the feed."""
        self._columns = [*VERSION_COLUMNS, *columns]
        self._count = count_fn
        self._exported = as_initial_versions(exported_speeches).select(self._columns)
        version_schema = StructType([FEED_SCHEMA[column] for column in self._columns])
        change_schema = StructType(
            [*version_schema, StructField("replaced", version_schema)]
        )
        self._versions = StoredTable(
            spark, f"{folder}/versions", change_schema, ["speech_id"]
        )

        counts_schema = count_fn(spark.createDataFrame([], version_schema), []).schema
        self._measures = [name for name in counts_schema.names if name not in keys]
        self.table = StoredTable(
            spark,
            f"{folder}/counts",
            counts_schema,
            keys,
            live=f"{self._measures[0]} > 0",
        )
        self.table.replace(count_fn(self._exported, []), 0)

    def apply(self, deliveries: DataFrame) -> None:
        """Apply deliveries to the counts, tolerating out-of-order and duplicate deliveries."""
        latest = materialize(latest_versions(deliveries.select(self._columns)))
        stored = self._versions.read(only=latest).select(self._columns)
        initial_versions = self._exported.join(
            broadcast_if_small(latest.select("speech_id")), "speech_id", "left_semi"
        )
        stored = latest_versions(stored.unionByName(initial_versions))
        # Table version 0 is reserved for the counts of the exported speeches.
        self._versions.upsert(
            filter_newer_versions(latest, stored), max(self._versions.next_version(), 1)
        )
        for table_version in range(
            max(self.table.next_version(), 1), self._versions.next_version()
        ):
            self._count_in(table_version)

    def _count_in(self, table_version: int) -> None:
        changes = self._versions.upserted([table_version])
        additions = changes.select(*self._columns, F.lit(1).alias("sign"))
        retractions = changes.filter(F.col("replaced").isNotNull()).select(
            "replaced.*", F.lit(-1).alias("sign")
        )
        counts = self._count(
            additions.unionByName(retractions).filter(~F.col("withdrawn")), ["sign"]
        )
        deltas = counts.withColumns(
            {name: F.col(name) * F.col("sign") for name in self._measures}
        ).drop("sign")
        if self.table.versions():
            deltas = materialize(deltas)
            deltas = deltas.unionByName(self.table.read(only=deltas))
        totals = deltas.groupBy(*self.table.keys).agg(
            *(F.sum(name).alias(name) for name in self._measures)
        )
        self.table.upsert(totals, table_version)
