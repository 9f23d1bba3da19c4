"""Partition ordered groups of rows into shards, minimizing the largest shard. Uses only built-in Spark functions.

Shards can be split only at group boundaries. A binary search finds the smallest capacity at which greedy packing
needs no more than the requested number of shards.

The full set of boundaries stays on the cluster. The driver searches a summary: the first and last boundary in each
of a few thousand offset buckets. It assumes that any offset between those two is a valid split point, which can only
underestimate the capacity. Spark then subdivides the buckets around these estimated split points, and the search
repeats until every split point is exact.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.arrays import find_interval_index, array_literal
from rostrum.operators.offsets import with_offsets
from rostrum.workspace import materialize_as_table

_SPLIT_BITS = 5
_NEARBY_BOUNDARIES = 16
_BALANCING_PASSES = 64


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both contiguous from 0, replacing existing columns.

    Rows are ordered by ``group``, then ``order``, and a group is never split. A group that exceeds the capacity
    gets its own shard, so it does not raise the capacity of the others. Shards are empty only if there are too few
    groups. Every column is shuffled, so pass only the ones that are needed.

    Null group keys form one group, which sorts first. Sizes that are null or below 1 count as 1. Duplicate rows, and
    rows that tie on ``order``, get consecutive slots.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed_df = df.select(
        F.struct("*").alias("row"),
        group.alias("group"),
        order.alias("order"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    offsets_df = materialize_as_table(
        with_offsets(packed_df, "group", ["order"], "size").drop("group", "order"),
        "placed",
    )
    boundaries = _GroupBoundaries(offsets_df, num_shards)
    splits = boundaries.best_cuts()
    return (
        offsets_df.withColumn("shard", find_interval_index(splits, F.col("offset")))
        .withColumn(
            "slot",
            F.col("row_index")
            - F.get(
                array_literal([boundaries.rows_before[split] for split in splits]),
                "shard",
            ),
        )
        .select(
            *(
                F.col("row")[name].alias(name)
                for name in df.drop("shard", "slot").columns
            ),
            "shard",
            "slot",
        )
    )


class _GroupBoundaries:
    """Tracks the group boundaries collected to the driver so far.

    ``unexplored`` maps each boundary that is followed by uncollected ones to its bucket: ``(shift, offset >> shift)``.
    """

    def __init__(self, offsets_df: DataFrame, num_shards: int):
        self.table = offsets_df.filter("group_offset = 0")
        self.shards = num_shards
        self.total, row_count = offsets_df.agg(
            F.coalesce(F.sum("size"), F.lit(0)), F.count("*")
        ).first()
        self.rows_before = {0: 0, self.total: row_count}
        self.unexplored: dict[int, tuple[int, int]] = {}
        self.known: list[int] = []
        self._summarise(F.lit((self.total // num_shards >> _SPLIT_BITS).bit_length()))

    def best_cuts(self) -> list[int]:
        """Return the start offset of each shard."""
        while True:
            capacity = bisect_left(
                range(self.total),
                True,
                key=lambda size: self._fill(size)[0][-1] == self.total,
            )
            splits, estimated_indices = self._fill(capacity)
            if not estimated_indices:
                return self._evened(self._use_all_shards(splits))[:-1]
            self._explore(estimated_indices)

    def _fill(self, capacity: int) -> tuple[list[int], list[int]]:
        """Pack shards greedily. Return the splits and the index of the known boundary before each estimated one."""
        splits, estimated_indices = [0], []
        while splits[-1] < self.total and len(splits) <= self.shards:
            limit = splits[-1] + capacity
            index = bisect_right(self.known, limit) - 1
            if self.known[index] in self.unexplored:
                estimated_indices.append(index)
            else:
                limit = self.known[index]
            splits.append(max(limit, self.known[bisect_right(self.known, splits[-1])]))
        return splits, estimated_indices

    def _explore(self, estimated_indices: list[int]) -> None:
        """Subdivide the buckets at and near estimated split points, since moving one also shifts the later ones."""
        buckets_by_shift = defaultdict(list)
        for index in estimated_indices:
            for boundary in self.known[
                max(index - _NEARBY_BOUNDARIES, 0) : index + _NEARBY_BOUNDARIES
            ]:
                if boundary in self.unexplored:
                    shift, bucket = self.unexplored.pop(boundary)
                    buckets_by_shift[shift].append(f"{bucket}L")
        cases = (
            f"WHEN shiftright(`offset`, {shift}) IN ({', '.join(bucket_ids)}) THEN {max(shift - _SPLIT_BITS, 0)}"
            for shift, bucket_ids in buckets_by_shift.items()
        )
        self._summarise(F.expr(f"CASE {' '.join(cases)} END"))

    def _summarise(self, shift: Column) -> None:
        """Collect each bucket's first and last boundary. ``shift`` is log2 of the bucket width, or null to skip."""
        bucket_stats = (
            self.table.withColumn("shift", shift)
            .filter("shift IS NOT NULL")
            .groupBy("shift", F.expr("shiftright(`offset`, shift)"))
            .agg(
                F.min("offset"),
                F.min("row_index"),
                F.max("offset"),
                F.max("row_index"),
                F.count("*"),
            )
        )
        for (
            bucket_shift,
            bucket,
            first,
            rows_before_first,
            last,
            rows_before_last,
            count,
        ) in bucket_stats.collect():
            self.rows_before |= {first: rows_before_first, last: rows_before_last}
            if count > 2:
                self.unexplored[first] = bucket_shift, bucket
        self.known = sorted(self.rows_before)

    def _middle(self, start: int, end: int) -> int | None:
        """Return the known boundary strictly inside the range that is closest to its midpoint, or ``None``."""
        index = bisect_right(self.known, (start + end) // 2)
        candidates = [
            boundary
            for boundary in self.known[index - 1 : index + 1]
            if start < boundary < end
        ]
        return min(
            candidates,
            key=lambda boundary: abs(2 * boundary - start - end),
            default=None,
        )

    def _use_all_shards(self, splits: list[int]) -> list[int]:
        """Split the largest shards in two until the requested count is reached or none can be split."""
        heap = sorted((start - end, start, end) for start, end in pairwise(splits))
        while heap and len(splits) <= self.shards:
            _, start, end = heapq.heappop(heap)
            if midpoint := self._middle(start, end):
                splits.append(midpoint)
                heapq.heappush(heap, (start - midpoint, start, midpoint))
                heapq.heappush(heap, (midpoint - end, midpoint, end))
        return sorted(splits)

    def _evened(self, splits: list[int]) -> list[int]:
        """Rebalance adjacent shards, since greedy packing underfills the last one. Never raises the maximum size."""
        for _, index in product(
            range(_BALANCING_PASSES), reversed(range(1, len(splits) - 1))
        ):
            splits[index] = self._middle(splits[index - 1], splits[index + 1])
        return splits
