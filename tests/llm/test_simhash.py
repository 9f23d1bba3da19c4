"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute-force implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rostrum.llm import golay
from rostrum.llm.simhash import near_duplicate_groups, find_near_duplicate_edges
from rostrum.operators.reports import create_small_dataframe
from tests.brute_force import components
from tests.comparing import rows
from tests.llm.corpora import documents, random_text


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(1 << 23, dtype=np.int32)))) == {2048}


def test_fingerprints_within_four_bits_both_emit_shared_key():
    rng = np.random.default_rng(2)
    left = rng.integers(-(2**63), 2**63 - 1, 4000)
    right = left ^ np.bitwise_xor.reduce(
        (1 << rng.integers(0, 64, (4, 4000))) * (rng.random((4, 4000)) < 0.9)
    )
    shared_keys = golay.shared_key(left, right)
    assert (shared_keys == golay.shared_key(right, left)).all()
    for fingerprints in (left, right):
        assert set(zip(shared_keys, fingerprints)) <= set(
            zip(*golay.fuzzy_keys(fingerprints))
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_distance", [2, 4])
def test_edges_connect_dense_cluster_without_emitting_all_pairs(spark, max_distance):
    rng = random.Random(3)
    clustered = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 5), rng.randrange(5)))
        for _ in range(300)
    }
    scattered = {~sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(100)}
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in clustered | scattered], "fingerprint long"
    )
    edges = rows(find_near_duplicate_edges(fingerprints_df, max_distance, tile_rows=40))
    pairs = [
        pair
        for pair in combinations(clustered | scattered, 2)
        if distance(*pair) <= max_distance
    ]
    assert components(edges) == components(pairs) and len(edges) < len(pairs)


def test_groups_are_connected_components_of_similar_fingerprints(spark):
    rng = random.Random(4)
    base_text = random_text(rng, 600)
    texts = [f"{base_text} {random_text(rng, 3 * n)}" for n in range(20)] + [
        random_text(rng, 50) for _ in range(10)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b",
        "a b c",
        "a b c d",
        random_text(rng, 70_000),
    ]
    corpus = [
        *enumerate(texts + ["hot copy"] * 300),
        (3, texts[3]),
        (-5, texts[25].upper()),
        (None, base_text),
    ]

    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in corpus
        if doc_id is not None
    ]
    distinct = {value for _, value in fingerprints}
    groups = components(
        (a, b) for a in distinct for b in distinct if distance(a, b) <= 4
    )
    min_doc_ids = {
        value: min(i for i, fingerprint in fingerprints if fingerprint in group)
        for group in groups
        for value in group
    }
    actual = [
        (i, value % 2**64, group)
        for i, value, group in rows(near_duplicate_groups(documents(spark, corpus)))
    ]
    assert sorted(actual) == sorted(
        (doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints
    )
    assert max(map(len, groups)) > 3


def test_handles_empty_input_and_rejects_max_distance_above_four(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=5)
