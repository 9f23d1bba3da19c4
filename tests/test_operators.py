"""Tests for the core operators on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostrum.operators import joins
from rostrum.operators.components import connected_components
from rostrum.operators.offsets import with_offsets
from rostrum.operators.ranking import number_rows, top_k
from rostrum.operators.reports import create_small_dataframe
from rostrum.operators.tiles import compare_in_tiles
from rostrum.workspace import get_shared_folder
from tests import brute_force
from tests.comparing import rows


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    return spark.range(6000, numPartitions=12).withColumn("key", key)


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group(skewed, k):
    groups = defaultdict(list)
    for row_id, key in sorted(rows(skewed), reverse=True):
        groups[key].append(row_id)
    expected = [
        (row_id, key, rank)
        for key, ids in groups.items()
        for rank, row_id in enumerate(ids[:k], start=1)
    ]
    assert sorted(rows(top_k(skewed, ["key"], [F.desc("id")], k))) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_number_rows_distributes_duplicates_across_partitions(skewed):
    numbered_rows = rows(
        number_rows(skewed.select("key"), ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    keys = sorted(key for _, key in rows(skewed))
    assert sorted((index, key) for key, index, _, _ in numbered_rows) == list(
        enumerate(keys)
    )
    assert {count for _, _, count, _ in numbered_rows} == {6000}
    assert (
        len({partition_id for key, _, _, partition_id in numbered_rows if key == -1})
        > 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_join_does_not_shuffle_hot_key(skewed):
    key_counts = Counter(key for _, key in rows(skewed))
    joined_df = joins.join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"], "count"
    )
    assert sorted(rows(joined_df)) == sorted(
        (key, row_id, key_counts[key]) for row_id, key in rows(skewed)
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < key_counts[-1] / 2


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_threshold_is_measured_in_bytes(spark):
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(
        spark.range(1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_cross_join_handles_too_many_values_to_broadcast(spark):
    values_df = spark.range(6000).select(
        F.nullif(F.col("id") % 3000, F.lit(7)).alias("topic")
    )
    actual = sorted(rows(joins.cross_join_values(spark.range(2), values_df)))
    assert actual == [
        (row_id, topic) for row_id in range(2) for topic in range(3000) if topic != 7
    ]


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_for_group_spanning_multiple_partitions(skewed):
    sized_df = skewed.withColumns(
        {"key": F.nullif("key", F.lit(2)), "size": F.col("id") % 5}
    )
    expected, totals = [], Counter()
    for index, (row_id, key, size) in enumerate(
        sorted(rows(sized_df), key=lambda r: (r[1] is not None, r[1], r[0]))
    ):
        expected.append((row_id, key, size, index, totals["all"], totals[key]))
        totals.update({"all": size, key: size})
    assert sorted(rows(with_offsets(sized_df, "key", ["id"], "size"))) == sorted(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_block_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(50).withColumn("key", (F.col("id") < 48).cast("int"))
    joined_df = joins.join_in_blocks(
        skewed_df.toDF("a", "key"), skewed_df.toDF("b", "key"), ["key"]
    )
    actual = rows(joined_df.select("a", "b", F.spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (a, b) for a in range(50) for b in range(50) if (a < 48) == (b < 48)
    ]
    assert len({partition_id for a, _, partition_id in actual if a < 48}) > 2


@pytest.mark.parametrize("last_links", [0, 100])
def test_connected_components_on_chain_star_and_random_edges(spark, last_links):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, 1000 + leaf) for leaf in range(1, 100)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(80)]
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(
            create_small_dataframe(spark, edges * 2, "a bigint, b bigint"), last_links
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.usefixtures("as_if_large")
def test_each_pair_in_bucket_is_compared_once_with_bounded_tile_size(spark):
    def emit_all_pairs(tile):
        comparison_count.add(tile.order.size)
        i, j = tile.pairs()
        return i, j, np.full(len(i), max(tile.order.shape))

    comparison_count = spark.sparkContext.accumulator(0)
    bucket = F.when(F.col("id") < 60, 0).otherwise(F.col("id") % 4 + 1)
    profiles_df = spark.range(66).select(
        "id", bucket.alias("bucket"), F.expr("map(0, 1d)").alias("vector")
    )
    compared_pairs = rows(
        compare_in_tiles(
            profiles_df, ["bucket"], ["id"], emit_all_pairs, {"side": "bigint"}
        )
    )
    assert sorted((a, b) for _, a, b, _ in compared_pairs) == [
        *combinations(range(60), 2),
        (60, 64),
        (61, 65),
    ]
    assert max(tile_size for *_, tile_size in compared_pairs) < 20
    assert comparison_count.value < 0.6 * 60**2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
