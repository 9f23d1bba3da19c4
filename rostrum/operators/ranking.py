"""Ranking and row numbering without shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.operators.joins import broadcast_if_small
from rostrum.workspace import materialize

_TOP_K_BUCKETS = 256


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``rank`` column.

    Spark's window group limit keeps ``k`` rows per group in each partition before the shuffle, but only for small
    ``k``. For larger ``k``, each group is first salted into a fixed number of buckets, each limited to ``k`` rows.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    elif k > group_limit_threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order_by, k)
    return _rank_and_limit(df, keys, order_by, k)


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    # Spark's fast prefix comparison only helps when the first sort key differs, so lead with a hash of all the keys.
    partition_keys = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``row_index`` within each group, and the group's size as ``row_count``.

    Rows are range-partitioned and numbered per partition, then offset by the row counts of preceding partitions.
    The source partition id is the last sort key, which spreads heavily duplicated keys across partitions.
    """
    sort_keys = [*keys, *order_by, "_origin"]
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_rows").over(group_window.orderBy("_range"))
                - F.col("_rows")
                - F.col("_first")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("row_count"),
        )
    )
    return partitioned.join(
        broadcast_if_small(materialize(offsets)), [*keys, "_range"]
    ).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("row_index"),
        "row_count",
    )


def halve_rows(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows and split them into ``half`` 1 and 2, each with a zero-based ``half_index``.

    If the row count is odd, the second half gets the extra row.
    """
    midpoint = F.expr("row_count div 2")
    in_first_half = F.col("row_index") < midpoint
    half_columns = {
        "half": F.when(in_first_half, 1).otherwise(2),
        "half_index": F.col("row_index") - F.when(in_first_half, 0).otherwise(midpoint),
    }
    return number_rows(df, order_by, keys).withColumns(half_columns).drop("row_count")
