"""Incremental counts over a stream of deliveries, with a per-batch cost that does not grow with history.

Each speech's current version is kept in Spark's keyed state. A delivery that supersedes it emits the new version
with ``sign`` 1 and retracts the old one with -1. The resulting count deltas are appended to a table and summed on read.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rostrum.sources.stored_table import StoredTable
from rostrum.streaming.live_counts import Counter

_VERSION = "revised_at string, delivery_id bigint, content string"
_MIN_APPENDS, _MAX_APPENDS = 16, 1024


def build_changelog(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a changelog of ``columns``, with ``sign`` 1 for new versions and -1 for the versions they supersede.

    Stale and duplicate deliveries emit no rows. A withdrawal stays in the state as a tombstone and can only retract.
    """
    versions = feed.select(
        "speech_id",
        # A timestamp string keeps its sort order and avoids time zone conversion in Python and the state store.
        F.col("revised_at").cast("string"),
        "delivery_id",
        F.when(~F.col("withdrawn"), F.to_json(F.struct(*columns))).alias("content"),
    )
    changelog = versions.groupBy("speech_id").applyInPandasWithState(
        _update_latest_version,
        "sign int, content string",
        _VERSION,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    content = F.from_json("content", feed.select(*columns).schema)
    return changelog.where("content IS NOT NULL").select(
        "sign", *(content[column].alias(column) for column in columns)
    )


def _update_latest_version(
    _: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = previous = state.get if state.exists else ("", 0, None)
    for chunk in deliveries:
        rows = chunk.to_numpy()[:, 1:]
        chunk_latest = tuple(rows[np.lexsort((rows[:, 1], rows[:, 0]))[-1]])
        latest = max(latest, chunk_latest, key=lambda version: version[:2])
    if latest is not previous:
        state.update(latest)
        yield pd.DataFrame({"sign": [1, -1], "content": [latest[2], previous[2]]})


class SignedCounts:
    """Additive counts by ``keys``, stored as deltas appended for each micro-batch of :func:`build_changelog`."""

    def __init__(
        self,
        changelog: DataFrame,
        folder: str,
        keys: Sequence[str],
        count_fn: Counter,
        partition_by: Sequence[str] = (),
    ):
        self._keys, self._count = keys, count_fn
        schema = count_fn(changelog, []).schema
        self._measures = [name for name in schema.names if name not in keys]
        self.table = StoredTable(
            changelog.sparkSession,
            f"{folder}/counts",
            schema,
            partition_by=partition_by,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's count deltas idempotently.

        The table is compacted when the deltas outgrow the last full snapshot, which limits write
        amplification, or when there are too many delta folders.
        """
        signed_measures = {name: F.col(name) * F.col("sign") for name in self._measures}
        self.table.upsert(
            self._count(batch_df, ["sign"]).withColumns(signed_measures), batch_id
        )
        num_appends, appended_bytes, snapshot_bytes = self.table.backlog()
        if num_appends >= _MAX_APPENDS or (
            num_appends >= _MIN_APPENDS and appended_bytes >= snapshot_bytes
        ):
            self.table.replace(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the current counts, excluding keys whose count has dropped to zero."""
        totals = (
            self.table.read()
            .groupBy(*self._keys)
            .agg(*(F.sum(name).alias(name) for name in self._measures))
        )
        return totals.where(F.col(self._measures[0]) > 0)
