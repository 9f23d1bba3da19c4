"""Connected components by randomised contraction.

Follows Bögeholz et al., "In-database connected component analysis", ICDE 2020. Each iteration draws a new
pseudo-random node order and contracts every node into the minimum of itself and its neighbours.
This removes a constant fraction of the nodes on average, so even a long chain takes O(log n) iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.workspace import materialize

MAX_LOCAL_EDGES = 50_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Contracts the graph until at most ``max_local_edges`` edges remain, then finishes in a single task to avoid
    many small distributed iterations. Both sides of every join are materialized, which lets Spark split the
    skewed partition of a high-degree node.
    """
    graph = materialize(edges.filter("a != b").select("a", "b"))
    mappings = []
    while not mappings or graph.count() > max_local_edges:
        mapping = materialize(_first_neighbours(graph, len(mappings)))
        contracted = _relabel(_relabel(graph, "a", mapping), "b", mapping).filter(
            "a != b"
        )
        graph = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        mappings.append(mapping)

    labels = graph.repartition(1).mapInArrow(
        _label_components_locally, mappings[0].schema.toNullable()
    )
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", materialize(labels))
    return labels


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges locally to one from each node to the smallest node in its component, omitting self-loops."""
    nodes, endpoints = np.unique(np.append(a, b), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(list(to_star_edges(*endpoints)), ["node", "component"])


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("turn"), F.col(side).alias("end"))
        for side in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("first")
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.end", "first.turn").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = df.join(
        labels.toDF("old", "new"), F.col(column) == F.col("old"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("new", column)).drop("old", "new")
