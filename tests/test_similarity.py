"""Test similarity joins, hashing and clustering against brute-force implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from rostrum.analyses import similarity
from rostrum.models.clustering import cluster_directions
from rostrum.operators.cosine_search import least_similar
from rostrum.plans.similarity import TRUE_NEIGHBOURS_SQL
from rostrum.session import TILE_ROWS, changed_settings
from tests import brute_force
from tests.comparing import assert_same_rows, rows, run_sql, table_rows
from tests.parliament import make_edge_case_speeches, to_dataframe, make_speech

PROFILE_KEYS = ("member_name", "political_party")


@pytest.fixture(scope="module")
def crowd():
    """Return the edge-case speeches plus near-duplicates that each omit up to eight words from a shared text."""
    rng = random.Random(5)
    base_terms = [f"article{number}" for number in range(50)]
    near_duplicates = [
        " ".join(rng.sample(base_terms, rng.randint(42, 50))) for _ in range(60)
    ]
    return make_edge_case_speeches() + [
        make_speech(10**12 + n, f"reader {n}", text=text)
        for n, text in enumerate(near_duplicates)
    ]


def close_pairs(speeches, metric, threshold):
    weights, _ = brute_force.profiles(speeches, *PROFILE_KEYS)
    sorted_keys = sorted(weights, key=lambda key: (key[0], key[1] is not None, key[1]))
    pair_distances = (
        (a, b, getattr(brute_force, metric)(weights[a], weights[b]))
        for a, b in combinations(sorted_keys, 2)
    )
    return [
        (*a, *b, distance) for a, b, distance in pair_distances if distance < threshold
    ]


@pytest.mark.parametrize(
    ("metric", "threshold"),
    [
        ("jaccard", 0.1),
        ("jaccard", 0.5),
        ("jaccard", 0.95),
        ("euclidean", 1.0),
        ("euclidean", 6.0),
    ],
)
def test_similarity_joins_match_brute_force(spark, crowd, metric, threshold):
    actual = rows(
        similarity.similar_members(to_dataframe(spark, crowd), metric, threshold)
    )
    assert_same_rows(actual, close_pairs(crowd, metric, threshold))
    assert [row[-1] for row in actual] == sorted(row[-1] for row in actual)
    assert actual[0][-1] == 0.0


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_groups_match_connected_components(spark, crowd):
    groups = defaultdict(set)
    for member, party, *group in rows(
        similarity.member_groups(to_dataframe(spark, crowd))
    ):
        groups[tuple(group)].add((member, party))
    edges = [(pair[:2], pair[2:4]) for pair in close_pairs(crowd, "jaccard", 0.1)]
    assert set(map(frozenset, groups.values())) == brute_force.components(edges)
    assert all(
        (member, party) in members and size == len(members)
        for (member, party, size), members in groups.items()
    )


def test_nearest_members_have_high_recall_and_exact_cosines_regardless_of_tile_size(
    spark, crowd
):
    weights = {
        key[0]: vector
        for key, vector in brute_force.profiles(crowd, "member_name")[0].items()
        if vector
    }
    cosines = {
        a: {b: brute_force.cosine(weights[a], weights[b]) for b in weights if b != a}
        for a in weights
    }
    top_cosines = {
        member: sorted(filter(None, others.values()))[-5:]
        for member, others in cosines.items()
    }

    actual = rows(similarity.nearest_members(to_dataframe(spark, crowd)))
    assert (
        len({row[:2] for row in actual})
        == len(actual)
        <= sum(map(len, top_cosines.values()))
    )
    assert all(
        cosine == approx(cosines[member][neighbour])
        for member, neighbour, _, cosine in actual
    )
    assert sum(
        cosine > top_cosines[member][0] - 1e-9 for member, _, _, cosine in actual
    ) >= 0.95 * sum(map(len, top_cosines.values()))
    with changed_settings(spark, {TILE_ROWS: 9}):
        assert_same_rows(
            rows(similarity.nearest_members(to_dataframe(spark, crowd))), actual
        )


def test_full_recall_search_returns_exact_neighbours(awkward_speeches, awkward_dir):
    actual = rows(similarity.nearest_members(awkward_speeches, recall=1))
    assert_same_rows(actual, table_rows(run_sql(TRUE_NEIGHBOURS_SQL, awkward_dir)))


@pytest.mark.parametrize(
    ("metric", "threshold"), [("jaccard", 0.2), ("euclidean", 6.0)]
)
def test_across_halves_excludes_pairs_within_same_half(spark, crowd, metric, threshold):
    sorted_keys = sorted(
        brute_force.profiles(crowd, *PROFILE_KEYS)[0],
        key=lambda key: (key[0], key[1] is not None, key[1]),
    )
    first_half = sorted_keys[: len(sorted_keys) // 2]
    expected = [
        pair
        for pair in close_pairs(crowd, metric, threshold)
        if pair[:2] in first_half and pair[2:4] not in first_half
    ]
    assert expected
    assert_same_rows(
        rows(
            similarity.similar_members(
                to_dataframe(spark, crowd), metric, threshold, True
            )
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_least_similar_pairs_of_dense_profiles(spark):
    rng = random.Random(11)
    vectors = [
        {term: 1 + rng.random() * (8 if n % 9 == 8 else 1) for term in range(6)}
        for n in range(60)
    ]
    vectors += vectors[-7:]
    profiles = spark.createDataFrame(
        [(0, *row) for row in enumerate(vectors)],
        "s int, n int, vector map<int, double>",
    )
    pairs = [
        (a, b, brute_force.cosine(vectors[a], vectors[b]))
        for a, b in combinations(range(len(vectors)), 2)
    ]
    expected_pairs = sorted(pairs, key=lambda pair: (round(pair[2], 6), pair))[:12]
    actual = rows(least_similar(profiles, ["s"], ["n"], 12).drop("s"))
    assert_same_rows(
        actual, [(*pair, rank) for rank, pair in enumerate(expected_pairs, start=1)]
    )


def test_minhash_signatures_estimate_similarity(spark, crowd):
    profiles = {
        key: weights
        for key, weights in brute_force.profiles(crowd, *PROFILE_KEYS)[0].items()
        if weights
    }
    actual = {
        row[:2]: row[2:]
        for row in rows(similarity.minhash_signatures(to_dataframe(spark, crowd)))
    }
    assert {key: size for key, (size, _) in actual.items()} == {
        key: len(terms) for key, terms in profiles.items()
    }
    errors = []
    for a, b in combinations(profiles, 2):
        estimated_distance = np.mean(np.not_equal(actual[a][1], actual[b][1]))
        assert estimated_distance == 0 or profiles[a].keys() != profiles[b].keys()
        errors.append(
            abs(estimated_distance - brute_force.jaccard(profiles[a], profiles[b]))
        )
    assert np.quantile(errors, 0.99) < 0.2
    reordered_df = similarity.minhash_signatures(
        to_dataframe(spark, crowd[::-1]).repartition(3)
    )
    assert {row[:2]: row[2:] for row in rows(reordered_df)} == actual


def test_projection_buckets_are_consistent_with_euclidean_distances(spark, crowd):
    speeches = crowd + [make_speech(-2, "filibuster", text="tax0 farm1 " * 3000)]
    weights, vocab_size = brute_force.profiles(speeches, *PROFILE_KEYS)
    actual = {
        row[:2]: row[2:]
        for row in rows(similarity.projection_buckets(to_dataframe(spark, speeches)))
    }
    assert actual.keys() == weights.keys()
    for key, (norm, buckets) in actual.items():
        assert norm == approx(brute_force.euclidean(weights[key], {}))
        assert len(buckets) == 300 and (norm > 0 or not any(buckets))
        expected_rms = norm / math.sqrt(vocab_size)
        assert np.sqrt(np.mean((5 * (np.array(buckets) + 0.5)) ** 2)) == approx(
            expected_rms, abs=2.5 + expected_rms / 4
        )
    for a, b in combinations(weights, 2):
        max_bucket_diff = np.abs(np.subtract(actual[a][1], actual[b][1])).max()
        assert max_bucket_diff <= math.ceil(
            brute_force.euclidean(weights[a], weights[b]) / 5
        )


def test_members_are_assigned_to_nearest_centroid(spark, crowd):
    weights = {
        key[0]: vector
        for key, vector in brute_force.profiles(crowd, "member_name")[0].items()
        if vector
    }
    members, clusters, distances = zip(
        *rows(similarity.member_clusters(to_dataframe(spark, crowd))), strict=True
    )
    assert sorted(members) == sorted(weights) and set(clusters) == set(range(10))

    vocabulary = sorted({term for vector in weights.values() for term in vector})
    points = np.array(
        [[weights[member].get(term, 0.0) for term in vocabulary] for member in members]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = np.array(
        [points[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(10)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == approx(
        centroid_distances[range(len(members)), clusters], abs=1e-9
    )
    assert np.mean(centroid_distances.min(axis=1) > np.array(distances) - 1e-9) >= 0.95


@pytest.mark.parametrize(("directions", "clusters"), [(1, 1), (4, 4), (12, 10)])
def test_cluster_count_is_capped_by_distinct_directions(spark, directions, clusters):
    # One direction is an outlier; the rest are so close that k-means alone is unlikely to separate them.
    slopes = [
        1000.0,
        *(1 + 10.0**-power for power in np.linspace(1, 6, directions - 1).tolist()),
    ]
    vectors = spark.createDataFrame(
        [
            (f"{n} {scale}", {0: scale, 1: scale * slope})
            for n, slope in enumerate(slopes)
            for scale in (1.0, 3.0)
        ],
        "name string, vector map<int, double>",
    )
    actual = rows(cluster_directions(vectors, "name", size=5000, clusters=10))
    assert {cluster for _, cluster, _ in actual} == set(range(clusters))
    assert (
        len({(name.split()[0], cluster) for name, cluster, _ in actual}) == directions
    )
