"""Test suffix sorting and repeated-substring removal against brute-force implementations."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm.jobs import repeated_passages
from rostrum.llm.repeats import remove_repeats
from rostrum.llm.suffix_sort import deep_shallow_sort
from tests.comparing import rows
from tests.llm.corpora import documents, random_text


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=40, max_size=200),
    st.integers(1, 30),
    st.integers(0, 16),
)
def test_sorts_each_suffix_bucket_and_marks_ties(byte_values, depth, shallow_depth):
    text = bytes(byte_values * 2)
    suffixes = np.arange(len(text) - depth + 1)
    bucket_sizes = np.array([7, 0, 1, len(suffixes) - 8])
    suffix_array, is_tied = deep_shallow_sort(
        np.frombuffer(text, np.uint8), suffixes, bucket_sizes, depth, shallow_depth
    )
    for lo, hi in pairwise([0, 7, 8, len(suffixes)]):
        prefixes = [text[start : start + depth] for start in suffix_array[lo:hi]]
        assert sorted(suffix_array[lo:hi]) == list(
            range(lo, hi)
        ) and prefixes == sorted(prefixes)
        assert list(is_tied[lo:hi]) == [False, *(a == b for a, b in pairwise(prefixes))]


def brute_force_remove_repeats(corpus, length):
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in corpus if doc_id is not None
    ]
    substring_counts = Counter(
        text[i : i + length]
        for _, text in encoded
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in encoded:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


@pytest.mark.parametrize(("length", "bucket_limit"), [(400, 1024), (40, 3)])
def test_removed_bytes_match_brute_force(spark, length, bucket_limit):
    rng = random.Random(1)
    passage = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    texts = [
        f"{random_text(rng, 90)} {passage} {random_text(rng, 9 * n)}" for n in range(12)
    ]
    texts += [
        None,
        "",
        "short",
        "a" * length,
        "b" * (length + 1),
        "é漢" * length,
        long_text,
    ]
    # Boundary cases: a match of exactly the minimum length, one a byte shorter, and one split across two documents.
    texts += [
        f"<{long_text[65_500 : 65_500 + length]}>",
        f"<{long_text[900 : 899 + length]}>",
    ]
    texts += [
        long_text[5000 : 5000 + length - 5],
        long_text[5000 + length - 5 : 5000 + length + 20],
    ]
    corpus = [
        *enumerate(texts),
        (None, long_text),
        (0, random_text(rng, 200)),
        *[(-(2**63), random_text(rng, 200))] * 2,
    ]

    actual = rows(
        remove_repeats(documents(spark, corpus), length, bucket_limit=bucket_limit)
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(corpus, length), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(documents(spark, []))) == []


def test_reports_passages_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    fifty_one_words = " ".join(f"a{n}" for n in range(51))
    fifty_words = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"one {fifty_one_words} two",
        f"three {fifty_one_words}",
        f"four {fifty_words} five",
        f"six {fifty_words}",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_repeated_words",
    ]
    assert sorted(rows(result_df)) == [
        (doc_id, len(text), 0, 0, sha256(text.encode()).hexdigest(), n_repeated_words)
        for doc_id, (text, n_repeated_words) in enumerate(zip(texts, [51, 51, 0, 0]))
    ]


def count_repeated_words(corpus, length):
    tokenized = [
        tuple((text or "").encode().split())
        for doc_id, text in corpus
        if doc_id is not None
    ]
    ngram_counts = Counter(
        words[i : i + length]
        for words in tokenized
        for i in range(len(words) - length + 1)
    )
    for words in tokenized:
        starts = [
            i
            for i in range(len(words) - length + 1)
            if ngram_counts[words[i : i + length]] > 1
        ]
        yield len(
            {position for start in starts for position in range(start, start + length)}
        )


@pytest.mark.parametrize(("length", "bucket_limit"), [(51, 1024), (12, 3)])
def test_repeated_word_counts_match_brute_force(spark, length, bucket_limit):
    rng = random.Random(2)
    passage = random_text(rng, length + 9)
    words = random_text(rng, 66_000).split()
    texts = [
        f"{random_text(rng, 90)} {passage} {random_text(rng, 9 * n)}" for n in range(12)
    ]
    texts += [
        None,
        "",
        " \n" * length,
        "x" * 500,
        "a " * length,
        "é漢 " * (length + 1),
        " ".join(words),
    ]
    # Matches with different whitespace, a match one word too short, and non-breaking spaces, which are not delimiters.
    texts += [
        "\t" + " \r\n".join(words[65_530 : 65_530 + length]),
        "\v".join(words[900 : 899 + length]),
    ]
    texts += [
        "\f".join(words[2000 : 2000 + length]) + "  ",
        "\xa0".join(words[3000 : 3000 + length]),
    ]
    corpus = [
        *enumerate(texts),
        (None, texts[0]),
        (0, random_text(rng, 200)),
        *[(-(2**63), random_text(rng, 200))] * 2,
    ]

    actual = rows(
        remove_repeats(
            documents(spark, corpus), passage_words=length, bucket_limit=bucket_limit
        )
    )
    expected = [
        (*row, count)
        for row, count in zip(
            brute_force_remove_repeats(corpus, 400),
            count_repeated_words(corpus, length),
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
