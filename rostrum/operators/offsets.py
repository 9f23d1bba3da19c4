"""Running totals over sorted rows, without shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.workspace import materialize_as_table


def with_offsets(
    df: DataFrame, group_col: str, order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Sort rows by ``group_col``, then ``order_by``, and add each row's start offset.

    Adds ``row_index`` (zero-based), ``offset`` (the sum of ``size_col`` over all preceding rows) and ``group_offset``
    (the same sum within the row's group). Rows are range-partitioned and summed per partition, so a large group
    spans many tasks. The broadcast table has one row per partition.
    """
    keys = [group_col, *order_by, "_origin"]
    partitioned = materialize_as_table(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    indexed = partitioned.join(
        F.broadcast(_compute_range_offsets(partitioned, group_col, size_col)), "_range"
    ).withColumns(
        {
            "row_index": F.col("_rows_before") + F.count("*").over(window) - 1,
            "offset": F.col("_size_before")
            + F.sum(size_col).over(window)
            - F.col(size_col),
        }
    )
    # The running max picks the current group, and negating the offset picks its first offset in this partition.
    local_start = -F.max(F.struct(group_col, (-F.col("offset")).alias("negated"))).over(
        window
    )["negated"]
    carried_start = F.when(
        F.col("_open.key").eqNullSafe(F.col(group_col)), -F.col("_open.negated")
    )
    return indexed.select(
        *df.columns,
        "row_index",
        "offset",
        (F.col("offset") - F.coalesce(carried_start, local_start)).alias(
            "group_offset"
        ),
    )


def _compute_range_offsets(
    partitioned: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Return the row count, total size and last group (with its negated start offset) preceding each partition."""
    totals = (
        partitioned.groupBy("_range", F.col(group_col).alias("key"))
        .agg(F.count("*").alias("rows"), F.sum(size_col).alias("size"))
        .groupBy("_range")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("size").alias("size"),
            F.max(F.struct("key", "size")).alias("last"),
        )
    )
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns(
        {
            f"_{name}_before": F.coalesce(F.sum(name).over(preceding), F.lit(0))
            for name in ("rows", "size")
        }
    )
    last_group_start = F.col("_size_before") + F.col("size") - F.col("last.size")
    open_group = F.max(
        F.struct(F.col("last.key").alias("key"), (-last_group_start).alias("negated"))
    ).over(preceding)
    return offsets.select(
        "_range", "_rows_before", "_size_before", open_group.alias("_open")
    )
