"""Test that joins to a large lookup table keep every match, shuffle few unmatched rows, and distribute hot keys."""

import pytest
from pyspark.sql import functions as F

from rostrum.llm.skew import bloom_prefilter, salted_join
from rostrum.session import BROADCAST_BYTES, changed_settings
from tests.comparing import rows


@pytest.mark.parametrize(
    ("budget", "most_others"), [(1, 20_000), (2048, 400), (1 << 20, 2)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, budget, most_others):
    probe_df = spark.range(-10_000, 10_000)
    lookup_df = spark.range(-10_000, 10_000, 100)
    with changed_settings(spark, {BROADCAST_BYTES: budget}):
        candidates = rows(bloom_prefilter(probe_df, lookup_df.union(lookup_df), "id"))
        assert rows(bloom_prefilter(probe_df, lookup_df.limit(0), "id")) == []
    assert (
        set(rows(lookup_df)) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= 200 + most_others
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = salted_join(
        facts_df, facts_df.groupBy("key").count(), "key", "count", F.col("id")
    )
    actual = rows(joined_df.select("id", "count", F.spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (n, 1 if n % 2 else 10_000) for n in range(20_000)
    ]
    assert len({partition_id for _, count, partition_id in actual if count > 1}) >= 6
