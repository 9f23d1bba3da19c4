"""Test LZ phrase signatures against the exact Jaccard similarity of the phrase sets."""

import random

from pyspark.sql import functions as F
from pytest import approx

from rostrum.llm import lz_fingerprint
from rostrum.llm.lz_fingerprint import (
    as_hex,
    iter_phrase_dictionaries,
    fingerprint_documents,
    signature_similarity,
    signature,
)
from tests.comparing import rows
from tests.llm.corpora import documents, random_text


def phrases(text):
    seen = set()
    data = (text or "").encode()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in seen:
            seen.add(data[start:end])
            start = end
    return seen


def test_each_phrase_is_shortest_unseen_prefix():
    assert list(iter_phrase_dictionaries(b"aababbababa")) == [
        {b"a", b"ab", b"abb", b"aba", b"b"}
    ]


def test_starts_new_dictionary_when_full(monkeypatch):
    monkeypatch.setattr(lz_fingerprint, "_DICTIONARY_PHRASES", 100)
    first, second = iter_phrase_dictionaries(b"x" * 70_000 + b"!!")
    assert len(first) > 100 and b"!" in second


def test_similarity_is_exact_for_small_phrase_sets_and_approximate_for_large(spark):
    rng = random.Random(11)
    long_text = random_text(rng, 50_000)
    pairs = [
        (None, ""),
        ("", "a"),
        ("abracadabra", "abracadaver"),
        ("é漢😀", "é漢"),
        (long_text, long_text),
    ]
    pairs += [
        (long_text, long_text[:split_at] + long_text[split_at:].upper())
        for split_at in (0, 60_000, 150_000)
    ]
    sig_a = signature(F.col("a"))
    sig_b = signature(F.col("b"))
    actual = rows(
        documents(spark, pairs, "a string, b string").select(
            "a", "b", signature_similarity(sig_a, sig_b), as_hex(sig_a), as_hex(sig_b)
        )
    )
    for left, right, estimate, left_hex, right_hex in actual:
        left_set = phrases(left)
        right_set = phrases(right)
        exact_jaccard = (
            len(left_set & right_set) / len(left_set | right_set)
            if left_set | right_set
            else 1.0
        )
        assert estimate == approx(
            exact_jaccard, abs=0.12 * (len(left_set | right_set) > 128)
        )
        assert len(left_hex) == 8 * min(len(left_set), 128) and (
            left_hex == right_hex
        ) == (left_set == right_set)


def test_handles_nulls_duplicates_and_empty_input(spark):
    corpus = documents(
        spark, [(1, None), (2, ""), (3, "some text"), (3, "some text"), (None, "no id")]
    )
    null_row, empty_row, text_row, duplicate_row = sorted(
        rows(fingerprint_documents(corpus, size=4))
    )
    assert (
        (null_row, empty_row) == ((1, []), (2, []))
        and text_row == duplicate_row
        and len(text_row[1]) == 4
    )
    assert rows(fingerprint_documents(documents(spark, []))) == []
