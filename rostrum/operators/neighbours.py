"""Each profile's nearest neighbours by cosine, without comparing every profile with every other.

The n profiles are divided into about sqrt(n) cells by k-means, and each searches only the cells nearest to it. How
many cells that must be is measured rather than assumed: some profiles, a multiple of sqrt(n), are audited against
all the others first, and the search goes as deep as it takes to find the required share of their neighbours.

The method is the same at every size. Nothing is broadcast or collected: cell centres are rows like the profiles,
and all comparisons run in tiles. Every cosine is exact, and every choice follows from hashes of the keys.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.functions.numbers import round_for_ranking
from rostrum.functions.vectors import collect_vector, norm
from rostrum.operators.ranking import top_k
from rostrum.operators.tiles import Tile, compare_in_tiles, round_array_for_ranking
from rostrum.workspace import materialize

RECALL = 0.98
_RECALL_SAMPLES_PER_CELL = 16
_K_MEANS_STEPS = 2


def find_nearest_neighbours(
    vectors: DataFrame, key: str, k: int, recall: float = RECALL, seed: int = 0
) -> DataFrame:
    """For each profile ``a``, the ``k`` others ``b`` of highest positive ``cosine``, with their ``rank``.

    About the share ``recall`` of the true neighbours is found. At 1 every cell is searched, and all are.
    """
    profiles = materialize(
        vectors.filter(F.size("vector") > 0).select(F.col(key).alias("name"), "vector")
    )
    cells = math.isqrt(profiles.count())
    lot = F.xxhash64(F.lit(seed), "name")

    centres = materialize(profiles.orderBy(lot, "name").limit(cells))
    for _ in range(_K_MEANS_STEPS):
        centres = materialize(
            _compute_centroids(profiles, _search_buckets(profiles, centres, 1))
        )

    depth = cells
    if recall < 1:
        audited = profiles.filter(
            F.pmod(lot, F.lit(max(cells, 1))) < _RECALL_SAMPLES_PER_CELL
        )
        homes = _search_buckets(profiles, centres, 1).select(
            F.col("name_a").alias("name_b"), F.col("name_b").alias("cell")
        )
        wanted = (
            _search_buckets(audited, profiles, k, others=True)
            .join(homes, "name_b")
            .select("name_a", "cell")
        )
        depths = wanted.join(
            _search_buckets(audited, centres, cells).withColumnRenamed(
                "name_b", "cell"
            ),
            ["name_a", "cell"],
        )
        depth = math.ceil(depths.agg(F.percentile("rank", recall)).first()[0] or cells)

    visits = (
        _search_buckets(profiles, centres, depth)
        .select("name_a", "name_b", "rank")
        .toDF("name", "cell", "visit")
    )
    visitors = materialize(visits).join(profiles, "name")
    found = _search_buckets(
        visitors, visitors.filter("visit = 1"), k, ["cell"], others=True
    )
    return found.select(
        F.col("name_a").alias(f"{key}_a"),
        F.col("name_b").alias(f"{key}_b"),
        "cosine",
        "rank",
    )


def _search_buckets(
    seekers: DataFrame,
    targets: DataFrame,
    k: int,
    bucket: Sequence[str] = (),
    others: bool = False,
) -> DataFrame:
    """Each seeker's ``k`` closest targets in any of its buckets. With ``others``, not itself and none at cosine 0."""

    def highest(tile: Tile) -> Sequence[np.ndarray]:
        cosines = tile.cosines()
        eligible = (
            (cosines > 0) & ~tile.equal("name")
            if others
            else np.ones(cosines.shape, bool)
        )
        best = np.argsort(
            np.where(eligible, -round_array_for_ranking(cosines), np.inf),
            axis=1,
            kind="stable",
        )[:, :k]
        i, place = np.nonzero(np.take_along_axis(eligible, best, axis=1))
        return i, best[i, place], cosines[i, best[i, place]]

    both = seekers.withColumn("seeks", F.lit(True)).unionByName(
        targets.withColumn("seeks", F.lit(False))
    )
    pairs = compare_in_tiles(
        both,
        bucket,
        ["name"],
        highest,
        {"cosine": "double"},
        left="seeks",
        right="NOT seeks",
    )
    return top_k(pairs, ["name_a"], [round_for_ranking("cosine").desc(), "name_b"], k)


def _compute_centroids(profiles: DataFrame, homes: DataFrame) -> DataFrame:
    """The sum of the unit vectors in each cell, taken term by term so that a crowded cell spreads over the tasks."""
    return (
        profiles.join(homes, F.col("name") == F.col("name_a"))
        .select(F.col("name_b").alias("name"), norm("vector").alias("norm"), "vector")
        .select("name", "norm", F.explode("vector").alias("term_id", "weight"))
        .groupBy("name", "term_id")
        .agg(F.sum(F.col("weight") / F.col("norm")).alias("weight"))
        .groupBy("name")
        .agg(collect_vector(F.col("term_id"), F.col("weight")).alias("vector"))
    )
