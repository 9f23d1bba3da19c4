"""Joins that check a table's size before broadcasting it and fall back to a shuffle when it is too large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from rostrum.session import BROADCAST_BYTES, TILE_ROWS, get_setting
from rostrum.workspace import materialize

_GRID_BLOCK_VALUES = 1024
_MAX_HOT_ROW_BYTES = 512


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in a broadcast table."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name!r}.")
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame with a flat schema is within the session's broadcast threshold."""
    size = df.agg(F.sum(_estimate_row_bytes(df))).first()[0]
    return (size or 0) <= get_setting(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame is within the threshold, and a sort-merge join otherwise."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed fact table to a lookup table with one row per key. ``how`` is ``inner`` or ``left``.

    The lookup's ``frequency_col`` holds each key's frequency in the fact table. A small lookup is broadcast in
    full. For a large one, only hot keys above a fixed fraction of all facts are broadcast, so their number is
    bounded by the inverse of that fraction. The remaining keys are all rare, so they shuffle evenly.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    broadcast_threshold = get_setting(lookup.sparkSession, BROADCAST_BYTES)
    size, total = lookup.agg(
        F.sum(_estimate_row_bytes(lookup)), F.sum(frequency_col)
    ).first()
    if (size or 0) <= broadcast_threshold:
        return facts.join(F.broadcast(lookup), keys, how)

    max_hot_keys = max(broadcast_threshold // _MAX_HOT_ROW_BYTES, 1)
    is_hot = (F.col(frequency_col) > total / max_hot_keys) & (
        _estimate_row_bytes(lookup) <= _MAX_HOT_ROW_BYTES
    )
    hot_lookup = F.broadcast(lookup.filter(is_hot))
    cold_joined_df = facts.join(hot_lookup, keys, "left_anti").join(
        lookup.hint("merge"), keys, how
    )
    return facts.join(hot_lookup, keys).unionByName(cold_joined_df)


def cross_join_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join with the distinct non-null values of a single-column table, so a report covers every combination.

    The values are hashed into blocks, so the join is distributed across tasks at any cardinality.
    """
    distinct_values = materialize(values.dropna().distinct())
    n_blocks = distinct_values.count() // _GRID_BLOCK_VALUES + 1
    blocked_values = distinct_values.withColumn(
        "_block", F.pmod(F.hash(*distinct_values.columns), F.lit(n_blocks))
    )
    replicated_df = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return replicated_df.join(broadcast_if_small(blocked_values), "_block").drop(
        "_block"
    )


def join_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two tables that may both be skewed on the join key, using salting. ``right`` is read twice.

    Each hot key on the right is salted into blocks, and left rows are replicated so blocks join in separate tasks.
    """
    keys = list(keys)
    block_rows = get_setting(right.sparkSession, TILE_ROWS)
    hot_keys = (
        right.groupBy(keys)
        .agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
        .filter("_blocks > 1")
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))
    n_blocks = F.coalesce("_blocks", F.lit(1))
    left = left.join(hot_keys, keys, "left").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    row_hash = F.xxhash64(
        *(
            field.name
            for field in right.schema
            if isinstance(field.dataType, AtomicType)
        )
    )
    right = right.join(hot_keys, keys, "left").withColumn(
        "_block", F.pmod(row_hash, n_blocks)
    )
    return (
        left.drop("_blocks")
        .join(right.drop("_blocks"), [*keys, "_block"])
        .drop("_block")
    )
