"""Test that shard assignment minimizes the largest shard over all contiguous splits of the ordered groups."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rostrum.llm.sharding import assign_shards
from tests.comparing import rows
from tests.llm.corpora import documents


def run_assign_shards(spark, entries, n_shards):
    df = documents(spark, entries, "name int, doc_id long, bytes long")
    return assign_shards(df, n_shards, F.col("bytes"), F.col("name"), F.col("doc_id"))


def smallest_capacity(sizes, n_shards):
    def is_feasible(capacity):
        shard_sizes = [0]
        for size in sizes:
            shard_sizes += [0] * (shard_sizes[-1] + size > capacity)
            shard_sizes[-1] += size
        return len(shard_sizes) <= n_shards and max(shard_sizes) <= capacity

    return bisect_left(range(sum(sizes)), True, key=is_feasible)


def many_groups(rng):
    return [
        (rng.randrange(30_000), n, int(rng.paretovariate(2) * 100))
        for n in range(40_000)
    ]


def one_hot_group(rng):
    return [(500 if n % 3 == 0 else n, n, rng.randint(50, 150)) for n in range(3000)]


def just_too_many_groups(_):
    return [(n, n, 10) for n in range(8)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("make", [many_groups, one_hot_group, just_too_many_groups])
def test_shards_are_contiguous_keep_groups_intact_and_minimize_max_size(spark, make):
    entries = sorted(make(random.Random(9)))
    actual = sorted(
        rows(
            run_assign_shards(spark, entries, 7).select(
                "shard", "slot", "name", "doc_id", "bytes"
            )
        )
    )
    assert [row[2:] for row in actual] == entries
    counts = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]
    assert (
        len({(row[0], row[2]) for row in actual})
        == len({name for name, _, _ in entries})
        and len(counts) == 7
    )

    shard_sizes, group_sizes = (
        [sum(row[4] for row in run) for _, run in groupby(actual, lambda row: row[key])]
        for key in (0, 2)
    )
    assert max(shard_sizes) == smallest_capacity(group_sizes, 7)
    if make is one_hot_group:
        assert sorted(shard_sizes)[-2] < 1.3 * (sum(shard_sizes) - max(shard_sizes)) / 6


def test_last_shard_is_not_underfilled(spark):
    sharded_df = run_assign_shards(spark, [(n, n, 10) for n in range(10)], 4)
    assert sorted(count for _, count in rows(sharded_df.groupBy("shard").count())) == [
        2,
        2,
        3,
        3,
    ]


def test_handles_nulls_duplicates_and_fewer_groups_than_shards(spark):
    entries = [
        (None, 2, None),
        (None, 1, 0),
        (4, None, 5),
        (4, 3, 5),
        (4, 3, 5),
        (6, 9, 2**40),
    ]
    sharded_df = run_assign_shards(spark, entries, 40)
    assert sharded_df.columns.count("shard") == 1 and {
        size for (size,) in rows(sharded_df.select("size"))
    } == {"extra"}
    assignments = sorted(rows(sharded_df.select("shard", "slot", "doc_id")))
    assert assignments == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 0, None),
        (1, 1, 3),
        (1, 2, 3),
        (2, 0, 9),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(run_assign_shards(spark, [], 3)) == []
