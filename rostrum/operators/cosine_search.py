"""Exact cosine similarity search over profiles, which are rows with key columns and a ``vector``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions.numbers import RANK_DECIMALS, round_for_ranking
from rostrum.functions.vectors import cosine, norm
from rostrum.operators.joins import broadcast_if_small, cross_join_values
from rostrum.operators.ranking import top_k
from rostrum.operators.tiles import Tile, compare_in_tiles, round_array_for_ranking
from rostrum.session import TILE_ROWS, get_setting
from rostrum.workspace import materialize

_COSINE_SCHEMA = {"cosine": "double"}
# Cosines that differ by more than this cannot round to the same value.
_TIE_TOLERANCE = 2 * 10.0**-RANK_DECIMALS


def least_similar_first() -> Column:
    """Return a sort expression for the rounded ``cosine``, ascending with nulls last."""
    return round_for_ranking("cosine").asc_nulls_last()


def compare_with_previous(
    vectors: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compare each profile with its predecessor by ``order_col``, adding ``previous`` and ``cosine``.

    Each group's first profile yields no row. ``order_col`` must have low cardinality, such as years or periods.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    lag_cols = {
        "previous": F.lag(order_col).over(window),
        "previous_vector": F.lag("vector").over(window),
    }
    pairs = vectors.withColumns(lag_cols).filter(F.col("previous").isNotNull())
    return pairs.select(
        *keys,
        order_col,
        "previous",
        cosine("previous_vector", "vector").alias("cosine"),
    )


def similarity_matrix(
    vectors: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the ``cosine`` and ``shared_terms`` count for all profile pairs in a group. Side ``a`` sorts first."""

    def score_pairs(tile: Tile) -> Sequence[np.ndarray]:
        pairs = tile.pairs()
        return *pairs, tile.cosines()[pairs], tile.shared_terms()[pairs]

    return compare_in_tiles(
        materialize(vectors),
        group_cols,
        keys,
        score_pairs,
        _COSINE_SCHEMA | {"shared_terms": "int"},
    )


def least_similar(
    vectors: DataFrame, group_cols: Sequence[str], keys: Sequence[str], k: int
) -> DataFrame:
    """Return each group's ``k`` pairs with the lowest ``cosine``, with their ``rank``. Ties are broken by key.

    Cosines are non-negative, so if the first block of profiles yields ``k`` pairs at 0, no later pair can enter
    the top k and the search exits early at linear cost. Otherwise the remaining profiles are pruned and compared
    with each other, once per pair of blocks. Either way, each tile emits at most ``k`` rows.
    """

    def select_bottom_k(
        tile: Tile, i: np.ndarray, j: np.ndarray
    ) -> Sequence[np.ndarray]:
        cosines = tile.cosines()[i, j]
        indices = np.lexsort((tile.pair_order(i, j), round_array_for_ranking(cosines)))[
            :k
        ]
        return i[indices], j[indices], cosines[indices]

    def search_ordered_pairs(tile: Tile) -> Sequence[np.ndarray]:
        return select_bottom_k(tile, *np.nonzero(tile.order < 0))

    def search_all_pairs(tile: Tile) -> Sequence[np.ndarray]:
        return select_bottom_k(tile, *tile.pairs())

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        return top_k(
            pairs,
            group_cols,
            [
                least_similar_first(),
                *(key + side for side in ("_a", "_b") for key in keys),
            ],
            k,
        )

    vectors = materialize(vectors)
    id_cols = [*group_cols, *keys]
    first_block = top_k(
        vectors.select(id_cols),
        group_cols,
        keys,
        get_setting(vectors.sparkSession, TILE_ROWS),
    )
    ranked_df = vectors.join(
        broadcast_if_small(materialize(first_block)), id_cols, "left"
    )
    initial_pairs = compare_in_tiles(
        ranked_df,
        group_cols,
        keys,
        search_ordered_pairs,
        _COSINE_SCHEMA,
        left="rank IS NOT NULL",
    )
    initial_pairs = materialize(select_top_pairs(initial_pairs))
    thresholds = broadcast_if_small(
        initial_pairs.filter(F.col("rank") == k).select(
            *group_cols, F.col("cosine").alias("bar")
        )
    )
    candidates = (
        ranked_df.filter("rank IS NULL")
        .join(thresholds, list(group_cols), "left")
        .filter(~round_for_ranking("bar").eqNullSafe(0))
    )
    if candidates.isEmpty():
        return initial_pairs
    remaining_pairs = compare_in_tiles(
        materialize(_prune_by_angle_bound(candidates, group_cols, keys)),
        group_cols,
        keys,
        search_all_pairs,
        _COSINE_SCHEMA,
    )
    return select_top_pairs(initial_pairs.drop("rank").unionByName(remaining_pairs))


def _prune_by_angle_bound(
    profiles: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Keep profiles whose cosine with another profile could be at or below their group's threshold, ``bar``.

    By the triangle inequality, the angle between two profiles is at most the sum of their angles to the centroid.
    """
    entries = (
        profiles.withColumn("norm", norm("vector"))
        .select(
            *group_cols, *keys, "norm", F.explode("vector").alias("term_id", "weight")
        )
        .withColumn("weight", F.col("weight") / F.col("norm"))
    )
    sums = entries.groupBy(*group_cols, "term_id").agg(F.sum("weight").alias("mean"))
    centroids = sums.withColumn(
        "mean",
        F.col("mean")
        / F.sqrt(F.sum(F.col("mean") ** 2).over(Window.partitionBy(*group_cols))),
    )
    angles = materialize(
        entries.join(
            broadcast_if_small(materialize(centroids)), [*group_cols, "term_id"]
        )
        .groupBy(*group_cols, *keys)
        .agg(
            F.acos(F.least(F.sum(F.col("weight") * F.col("mean")), F.lit(1.0))).alias(
                "angle"
            )
        )
    )
    max_angles = broadcast_if_small(
        angles.groupBy(*group_cols).agg(F.max("angle").alias("widest"))
    )
    lower_bound = F.cos(F.col("angle") + F.col("widest"))
    joined_df = profiles.join(
        angles.join(max_angles, list(group_cols)), [*group_cols, *keys], "left"
    )
    return joined_df.filter(
        F.coalesce(lower_bound <= F.col("bar") + _TIE_TOLERANCE, F.lit(True))
    ).select(*group_cols, *keys, "vector")


def cosines_with_group_sums(vectors: DataFrame, key: str, group_col: str) -> DataFrame:
    """Compute the ``cosine`` between each profile and the vector sum of each ``group``, such as each party.

    A profile is excluded from the sum of its own group, given by ``group_col``, which must have low cardinality.
    """
    weight = F.col("weight")
    total = F.col("total")
    is_own_group = F.col("group") == F.col(group_col)
    entries = vectors.select(
        key, group_col, F.explode("vector").alias("term_id", "weight")
    )
    # Store each term's fraction of its group's squared norm as a decimal so that subtraction is exact. In floating
    # point, excluding a profile from a group that it dominates would cause catastrophic cancellation.
    sums = materialize(
        entries.groupBy(F.col(group_col).alias("group"), "term_id")
        .agg(F.sum(weight).alias("total"))
        .withColumn("square", F.sum(total * total).over(Window.partitionBy("group")))
        .withColumn("part", (total * total / F.col("square")).cast("decimal(38, 34)"))
    )
    group_stats = sums.groupBy("group").agg(
        F.max("square").alias("square"), F.sum("part").alias("all_parts")
    )

    leave_one_out_total = total - F.when(is_own_group, weight).otherwise(0.0)
    overlaps = (
        entries.join(broadcast_if_small(sums), "term_id")
        .groupBy(key, group_col, "group")
        .agg(
            F.sum(weight * leave_one_out_total).alias("dot"),
            F.sum(leave_one_out_total * leave_one_out_total).alias("square_inside"),
            F.sum(F.when(is_own_group, F.col("part"))).alias("parts_inside"),
        )
    )
    leave_one_out_sq_norm = F.col("square_inside") + F.col("square") * (
        F.col("all_parts") - F.col("parts_inside")
    )
    norm_product = F.col("norm") * F.sqrt(
        F.when(is_own_group, leave_one_out_sq_norm).otherwise(F.col("square"))
    )
    return (
        cross_join_values(
            vectors.select(key, group_col, norm("vector").alias("norm")),
            vectors.select(F.col(group_col).alias("group")),
        )
        .join(broadcast_if_small(group_stats), "group", "left")
        .join(overlaps, [key, group_col, "group"], "left")
        .select(
            key,
            group_col,
            "group",
            F.try_divide(F.nvl("dot", F.lit(0.0)), norm_product).alias("cosine"),
        )
    )
