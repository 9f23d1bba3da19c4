"""Similarity joins: generate candidate profile pairs by hashing, then filter them by exact distance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.vectors import norm
from rostrum.operators import hashing
from rostrum.operators.components import connected_components
from rostrum.operators.joins import join_in_blocks, join_lookup
from rostrum.operators.profiles import Profiles
from rostrum.operators.tiles import Tile, compare_in_tiles
from rostrum.session import TILE_ROWS, get_setting
from rostrum.workspace import materialize

_BAND_KEYS = ("band", "band_hash")
_DISTANCE_SCHEMA = {"distance": "double"}

# Upper bound on floating-point error, relative to the values being compared.
_ROUNDING_TOLERANCE = 1e-12


def jaccard_pairs(
    profiles: Profiles, threshold: float, is_early: Column | None = None
) -> DataFrame:
    """Return unordered pairs of non-empty profiles whose term sets have a Jaccard ``distance`` below ``threshold``.

    Identical sets are deduplicated before the search. MinHash LSH selects candidates that share a signature band,
    missing one in a million true pairs. Only ids go through the band join; candidate pairs never carry their sets.
    If given, ``is_early`` selects the profiles up to a cutoff key, and only pairs spanning the cutoff are returned.
    """
    keys, terms = profiles.keys, F.map_keys("vector")
    members = _banded_sets(profiles, threshold).withColumns(
        {"terms": terms, "digest": F.md5(F.to_json(terms))}
    )
    members = materialize(
        members.drop("vector").withColumn("profile", F.monotonically_increasing_id())
    )
    set_ids = members.groupBy("digest").agg(
        F.min("profile").alias("set"), F.count("*").alias("copies")
    )
    members = join_lookup(members, set_ids, ["digest"], "copies")
    sides = (
        (members, members)
        if is_early is None
        else (members.filter(is_early), members.filter(~is_early))
    )

    pairs = band_candidates(*sides, "set_a <= set_b" if is_early is None else "true")
    pairs = _with_distances(
        pairs,
        materialize(members.filter("profile = set").select("set", _bitmap("terms"))),
    )
    pairs = pairs.filter(F.col("distance") < threshold - _ROUNDING_TOLERANCE)

    for side, side_members in zip("ab", sides, strict=True):
        suffixed = side_members.select(
            *(F.col(column).alias(f"{column}_{side}") for column in ("set", *keys))
        )
        pairs = join_in_blocks(pairs, suffixed, [f"set_{side}"])
    a, b = _pair_key_structs(keys)
    deduped = pairs.filter((F.col("set_a") != F.col("set_b")) | (a < b))
    return _canonicalize_pairs(
        deduped.select(*(f"{key}_{side}" for side in "ab" for key in keys), "distance"),
        keys,
    )


def _bitmap(terms: str) -> Column:
    """Encode a non-empty set of term ids as a ``bits`` bitmap, padded to whole 64-bit words."""

    @F.arrow_udf("binary")
    def pack_bits(sets: pa.Array) -> pa.Array:
        masks = (
            np.bincount(ids, minlength=(ids.max() | 63) + 1)
            for ids in (row.values.to_numpy() for row in sets)
        )
        return pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())

    return pack_bits(terms).alias("bits")


def _with_distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` to each ``(set_a, set_b)`` pair, using the ``bits`` bitmap of each ``set``.

    Sets are hashed into blocks. The pairs between two blocks form a tile, and each set is shuffled once per tile.
    """
    num_blocks = sets.count() // get_setting(sets.sparkSession, TILE_ROWS) + 1
    block_a, block_b = (
        F.pmod(F.xxhash64(side), F.lit(num_blocks)) for side in ("set_a", "set_b")
    )
    endpoints = F.expr("stack(2, set_a, set_b, set_b, NULL) AS (set, partner)")

    def compute_distances(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("set")
        ids = rows["set"].to_numpy()
        bitmaps = rows["bits"].to_pylist()
        partners = rows["partners"].combine_chunks()
        width = max(map(len, bitmaps))
        words = np.frombuffer(
            b"".join(bits.ljust(width, b"\0") for bits in bitmaps), np.uint64
        ).reshape(len(ids), -1)
        a = partners.value_parent_indices().to_numpy()
        b = np.searchsorted(ids, partners.flatten())
        groups = zip(
            words, np.split(b, np.cumsum(partners.value_lengths())[:-1]), strict=True
        )
        overlap = np.concatenate(
            [
                np.bitwise_count(bitmap & words[indices]).sum(axis=1)
                for bitmap, indices in groups
            ]
        )
        sizes = np.bitwise_count(words).sum(axis=1)
        return pa.table(
            {
                "set_a": ids[a],
                "set_b": ids[b],
                "distance": 1 - overlap / (sizes[a] + sizes[b] - overlap),
            }
        )

    return (
        pairs.select((block_a * num_blocks + block_b).alias("tile"), endpoints)
        .groupBy("tile", "set")
        .agg(F.collect_list("partner").alias("partners"))
        .join(sets, "set")
        .groupBy("tile")
        .applyInArrow(compute_distances, "set_a bigint, set_b bigint, distance double")
    )


def _jaccard_distance(a: str, b: str) -> Column:
    return 1 - F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def band_candidates(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    """Return distinct ``(set_a, set_b)`` pairs that share one of their ``bands`` and satisfy a SQL condition."""
    a, b = (
        _explode_bands(side).select(*_BAND_KEYS, "set").distinct()
        for side in (left, right)
    )
    joined = join_in_blocks(
        a.withColumnRenamed("set", "set_a"),
        b.withColumnRenamed("set", "set_b"),
        _BAND_KEYS,
    )
    return joined.filter(condition).select("set_a", "set_b").distinct()


def jaccard_components(profiles: Profiles, threshold: float) -> DataFrame:
    """Label each non-empty profile with its connected ``component`` in the graph of :func:`jaccard_pairs`.

    Pairs are not enumerated, since a large cluster of near-duplicates has too many. Each profile is first compared
    with one leader per LSH bucket, which connects such a cluster at linear cost. Only profiles outside a bucket's
    largest component are then compared with the whole bucket, and each tile emits a spanning forest.
    """
    sets = materialize(
        _banded_sets(profiles, threshold).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    sets = _merge_components(
        sets.withColumn("component", F.col("node")),
        _build_leader_edges(sets, threshold),
    )
    banded = _explode_bands(sets).select(*_BAND_KEYS, "node", "component", "vector")
    multi_component_buckets = (
        banded.groupBy(*_BAND_KEYS, "component")
        .count()
        .groupBy(*_BAND_KEYS)
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.sum("count").alias("size"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )

    def find_spanning_edges(tile: Tile) -> Sequence[np.ndarray]:
        left = tile.left["component"]
        right = tile.right["component"]
        i, j, _ = _within_jaccard_distance(tile, left[:, None] != right, threshold)
        a, b = left[i], right[j]
        forest_indices = _spanning_forest(a, b)
        return (
            i[forest_indices],
            j[forest_indices],
            a[forest_indices],
            b[forest_indices],
        )

    unresolved = materialize(
        join_lookup(banded, multi_component_buckets, _BAND_KEYS, "size")
    )
    schema = {"a": "bigint", "b": "bigint"}
    edges = compare_in_tiles(
        unresolved,
        _BAND_KEYS,
        ["node"],
        find_spanning_edges,
        schema,
        left="component != largest",
    )
    return _merge_components(sets, edges).select(*profiles.keys, "component")


def _banded_sets(profiles: Profiles, threshold: float) -> DataFrame:
    signatures = profiles.vectors(
        hashing.minhash_signature().alias("signature")
    ).filter(F.size("vector") > 0)
    bands = hashing.bands("signature", hashing.band_width(1 - threshold))
    binary_vector = F.transform_values(
        "vector", lambda _term, _weight: F.lit(1).cast("tinyint")
    )
    return signatures.select(
        *profiles.keys, binary_vector.alias("vector"), bands.alias("bands")
    )


def _explode_bands(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("bands").alias(*_BAND_KEYS))


def _within_jaccard_distance(
    tile: Tile, candidate_mask: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Return the row indices and distances of candidate pairs with a Jaccard distance below ``threshold``."""
    i, j = np.nonzero(candidate_mask)
    overlap = tile.shared_terms()[i, j] if len(i) else 0
    distances = 1 - overlap / (tile.left.sizes[i] + tile.right.sizes[j] - overlap)
    return [
        values[distances < threshold - _ROUNDING_TOLERANCE]
        for values in (i, j, distances)
    ]


def _build_leader_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Build edges ``(a, b)`` from each profile to its buckets' pseudo-random leaders, if within ``threshold``."""
    members = _explode_bands(sets).select(*_BAND_KEYS, F.col("node").alias("a"))
    leaders = members.groupBy(*_BAND_KEYS).agg(
        F.min_by("a", F.xxhash64("band", "a")).alias("b"), F.count("*").alias("size")
    )
    with_leaders = join_lookup(members, leaders.filter("size > 1"), _BAND_KEYS, "size")
    candidates = with_leaders.select("a", "b").filter("a != b").distinct()
    for side in ("a", "b"):
        term_sets = sets.select(
            F.col("node").alias(side), F.map_keys("vector").alias(f"set_{side}")
        )
        candidates = candidates.join(term_sets, side)
    return candidates.filter(
        _jaccard_distance("set_a", "set_b") < threshold - _ROUNDING_TOLERANCE
    )


def _merge_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by the edges ``(a, b)``."""
    mapping = connected_components(edges).select(
        F.col("node").alias("component"), F.col("component").alias("into")
    )
    relabelled = sets.join(mapping, "component", "left").withColumn(
        "component", F.coalesce("into", "component")
    )
    return materialize(relabelled.drop("into"))


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the indices of edges ``(a, b)`` that form a spanning forest, using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    forest_indices = []
    for index, edge in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        root_a, root_b = map(find_root, edge)
        if root_a != root_b:
            parent[root_a] = root_b
            forest_indices.append(index)
    return np.array(forest_indices, dtype=np.int64)


def euclidean_pairs(
    profiles: Profiles, threshold: float, is_early: Column | None = None
) -> DataFrame:
    """Return all unordered pairs of profiles whose vectors have a Euclidean ``distance`` below ``threshold``.

    Two blocking keys prune the search without false negatives. Matching profiles have equal counts of every term
    whose IDF is at least the threshold, since one extra occurrence would put them too far apart. Their norms also
    differ by less than the threshold, so they fall in the same or adjacent norm bins (``shell``) of that width.
    See :func:`jaccard_pairs` for ``is_early``.
    """
    high_idf_hash = F.when(
        F.col("idf") >= threshold, F.xxhash64("term_id", "tf")
    ).otherwise(0)
    vectors = materialize(
        profiles.vectors(F.bit_xor(high_idf_hash).alias("decisive_counts")).withColumn(
            "own_shell", F.floor(norm("vector") / threshold)
        )
    )
    binned = vectors.withColumn(
        "shell", F.explode(F.array("own_shell", F.col("own_shell") - 1))
    )

    def find_matches(tile: Tile) -> Sequence[np.ndarray]:
        left, right = tile.left, tile.right
        sq_norm_sums = left.squares[:, None] + right.squares
        candidates = (
            sq_norm_sums - 2 * tile.dots()
            < threshold**2 + _ROUNDING_TOLERANCE * sq_norm_sums
        )
        candidates &= (tile.order < 0) | (right["own_shell"] != right["shell"])
        # The subtraction above suffers catastrophic cancellation for close vectors, so recompute term by term.
        sq_dists = [
            ((right.matrix[mask] - a) ** 2).sum(axis=1)
            for a, mask in zip(left.matrix, candidates, strict=True)
        ]
        i, j = np.nonzero(candidates)
        distances = np.sqrt(
            np.concatenate(sq_dists) + left.rest_squares[i] + right.rest_squares[j]
        )
        return [values[distances < threshold] for values in (i, j, distances)]

    bucket_keys = ["decisive_counts", "shell"]
    pairs = compare_in_tiles(
        binned,
        bucket_keys,
        profiles.keys,
        find_matches,
        _DISTANCE_SCHEMA,
        left="shell = own_shell",
    )
    pairs = _canonicalize_pairs(pairs.drop(*bucket_keys), profiles.keys)
    if is_early is None:
        return pairs
    for side, condition in (("_a", is_early), ("_b", ~is_early)):
        pairs = pairs.withColumns(
            {key: F.col(key + side) for key in profiles.keys}
        ).filter(condition)
    return pairs.drop(*profiles.keys)


def _pair_key_structs(keys: Sequence[str]) -> list[Column]:
    return [
        F.struct(*(F.col(key + side).alias(key) for key in keys))
        for side in ("_a", "_b")
    ]


def _canonicalize_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Swap the sides of each pair where needed so that side ``a`` sorts first."""
    ordered = {
        "_a": F.least(*_pair_key_structs(keys)),
        "_b": F.greatest(*_pair_key_structs(keys)),
    }
    return pairs.withColumns(
        {key + side: profile[key] for side, profile in ordered.items() for key in keys}
    )
