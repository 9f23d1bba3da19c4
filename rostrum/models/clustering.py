"""K-means clustering of L2-normalized profile vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.functions.vectors import dense_blocks, norm, to_ml_vector
from rostrum.workspace import materialize

_GRID = 2.0**40
_NEGLIGIBLE_DISTANCE = 1e-9


def cluster_directions(
    vectors: DataFrame,
    key: str,
    size: int,
    clusters: int,
    seed: int = 0,
    iterations: int = 100,
) -> DataFrame:
    """Normalize the non-zero vectors of dimension ``size`` to unit length and group them into non-empty clusters.

    Returns the ``key``, the ``cluster`` and the ``distance`` to its centroid. Fewer clusters than requested are
    returned only if there are too few distinct directions.
    """
    with_norms = materialize(
        vectors.filter(F.size("vector") > 0).select(
            key, "vector", norm("vector").alias("norm")
        )
    )
    if with_norms.isEmpty():
        return with_norms.select(
            key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    # Quantize so that scalar multiples of a vector become exactly equal and always land in the same cluster.
    unit_vector = F.transform_values(
        "vector", lambda _, weight: F.rint(weight / F.col("norm") * _GRID) / _GRID
    )
    points = materialize(
        with_norms.select(key, unit_vector.alias("vector")).withColumns(
            {
                "features": to_ml_vector("vector", size),
                "direction": F.xxhash64(F.map_entries("vector")),
            }
        )
    )
    # The row solver, unlike the block solver, handles fewer distinct points than clusters.
    k_means = KMeans(
        k=clusters, seed=seed, maxIter=iterations, solver="row", predictionCol="label"
    )
    predictions = k_means.fit(points).transform(points)

    # K-means may leave clusters empty. Reseed each one with the direction farthest from its centroid.
    for new_label in range(clusters, 2 * clusters):
        result, num_nonempty = _with_distances(predictions)
        if num_nonempty == clusters:
            break
        farthest = (
            result.orderBy(F.desc("distance"), key)
            .select("distance", "direction")
            .first()
        )
        if farthest.distance <= _NEGLIGIBLE_DISTANCE:
            break
        should_reassign = F.col("direction") == farthest.direction
        predictions = predictions.withColumn(
            "label", F.when(should_reassign, new_label).otherwise(F.col("label"))
        )
    return result.select(key, "cluster", "distance")


def _with_distances(predictions: DataFrame) -> tuple[DataFrame, int]:
    """Add a contiguous zero-based ``cluster`` id and the centroid ``distance``; also return the cluster count."""
    rows = (
        predictions.groupBy("label").agg(Summarizer.mean(F.col("features"))).collect()
    )
    labels = sorted(label for label, _ in rows)
    centroids = np.array([dict(rows)[label].toArray() for label in labels])

    @F.arrow_udf("double")
    def compute_distance(
        clusters: pa.Array, ids: pa.Array, weights: pa.Array
    ) -> pa.Array:
        diffs = (
            block - centroids[clusters[row_slice].to_numpy()]
            for row_slice, block in dense_blocks(ids, weights, centroids.shape[1])
        )
        return pa.array(
            np.concatenate([np.linalg.norm(diff, axis=1) for diff in diffs])
        )

    reindexed = predictions.withColumn(
        "cluster", (F.array_position(F.lit(labels), F.col("label")) - 1).cast("int")
    )
    distance = compute_distance("cluster", F.map_keys("vector"), F.map_values("vector"))
    return reindexed.withColumn("distance", distance), len(labels)
