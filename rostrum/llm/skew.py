"""Helpers for joining on skewed keys when the lookup table is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.session import BROADCAST_BYTES, get_setting
from rostrum.workspace import materialize_as_table

_HOT_KEYS = 10_000
_ROWS_PER_SALT = 128
_FILTER_CELL_BYTES = 32


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    Uses a blocked Bloom filter in which each key sets three bits of one 64-bit block. The number of blocks is capped
    by the broadcast budget, so a larger lookup table only raises the false positive rate.
    """
    num_blocks = max(
        get_setting(df.sparkSession, BROADCAST_BYTES) // _FILTER_CELL_BYTES, 1
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )

    def with_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hash", F.xxhash64(key)).withColumn(
            "_cell", F.pmod("_hash", F.lit(num_blocks))
        )

    bloom_df = (
        with_hash_columns(lookup_df).groupBy("_cell").agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = with_hash_columns(df).join(F.broadcast(bloom_df), "_cell")
    return probed_df.filter(F.col("_bits").bitwiseAND(mask) == mask).select(df.columns)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_column: str,
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` whose ``count_column`` holds the number of rows for each ``key``.

    Rows with hot keys are salted with a hash of ``salt_source``, and their lookup rows are replicated for every salt
    value. Only the hashes of the hot keys, at most 10,000, are broadcast. Any key beyond that limit accounts for
    less than 1/10,000 of the rows.
    """
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        lookup_df.filter(F.col(count_column) > _ROWS_PER_SALT)
        .groupBy(F.xxhash64(key).alias("_hot"))
        .agg(F.ceil(F.max(count_column) / _ROWS_PER_SALT).alias("_slices"))
        .orderBy(F.desc("_slices"), "_hot")
        .limit(_HOT_KEYS)
    )
    hot_keys = F.broadcast(materialize_as_table(hot_keys, "hot-keys"))
    num_salts = F.least(F.coalesce("_slices", F.lit(1)), F.lit(max_salts))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_hot", F.xxhash64(key)).join(
            hot_keys, "_hot", "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_slice"))

    left_df = with_salt(df, F.pmod(F.xxhash64(salt_source), num_salts))
    right_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left_df.join(right_df, [key, "_slice"], how).drop("_slice")
