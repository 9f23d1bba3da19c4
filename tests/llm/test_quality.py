"""Test the FTRL update against the published algorithm and the classifier on synthetic held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from rostrum.llm.batches import SpanHasher
from rostrum.llm.inputs import labelled_texts
from rostrum.llm.quality import QualityModel, QualitySettings
from tests.comparing import rows
from tests.llm.corpora import documents, random_text

EXAMPLES_SCHEMA = "doc_id long, text string, quality int"
FAST_SETTINGS = QualitySettings(epochs=2, learners=3)


def make_labelled_examples(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        words = random_text(rng, rng.randint(10, 150)).split()
        junk_texts = [
            " | ".join(words),
            "$$$ ".join(words),
            " ".join(word for word in words[:9] for _ in range(12)),
        ]
        yield doc_id, (
            junk_texts[doc_id % 12] if doc_id % 12 < 3 else " ".join(words)
        ), int(doc_id % 12 >= 3)


def ngram_counts(text):
    tokens = re.findall(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+|\n", text.lower())
    counts = Counter()
    for n in (1, 2, 3):
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        counts.update(
            ngrams
            + [
                "echo"
                for ngram, next_ngram in zip(ngrams, ngrams[n:])
                if ngram == next_ngram
            ]
        )
    return counts


def assert_features_are_ngram_counts(batch):
    wide_hash_settings = QualitySettings(ngram_words=3, hash_bits=50)
    starts, indices, values = wide_hash_settings.features(batch, SpanHasher())
    for text, *row in zip(
        batch, np.split(indices, starts[1:]), np.split(values, starts[1:]), strict=True
    ):
        counts = sorted(ngram_counts(text).values())
        assert sorted(row[1][1:]) == approx(
            [count / math.hypot(*counts) for count in counts]
        )
        assert np.array_equal(
            row, wide_hash_settings.features([text], SpanHasher())[1:]
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAb é,!\n\t\0", max_size=25).map(str.encode), min_size=1, max_size=6
    )
)
def test_ngram_counts_are_independent_of_other_texts_in_batch(batch):
    assert_features_are_ngram_counts(batch)


def test_ngrams_span_slice_boundaries_in_long_text():
    assert_features_are_ngram_counts(
        [b"one", b"one two,\nthree three " * 30_000, b"", b"three"]
    )


def test_update_matches_ftrl_proximal_reference():
    rng = random.Random(15)
    ftrl_settings = QualitySettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(60):
        features, label = {
            i: rng.random() for i in rng.sample(range(6), 3)
        }, rng.randrange(2)
        ftrl_settings.update(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        w = [
            (abs(z_i) > 0.3)
            * (math.copysign(0.3, z_i) - z_i)
            / ((1 + math.sqrt(n_i)) / 0.5 + 0.1)
            for z_i, n_i in zip(z, n)
        ]
        error = 1 / (1 + math.exp(-sum(w[i] * x for i, x in features.items()))) - label
        for i, x in features.items():
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += (error * x) ** 2
    assert state == approx(np.array([z, n]))


def test_model_is_independent_of_partitioning_and_classifies_held_out_texts(spark):
    examples = [
        *make_labelled_examples(16, 300),
        (300, None, 0),
        (301, "", 0),
        (302, "text", None),
        (None, "text", 1),
    ]
    train_dfs = documents(spark, examples, EXAMPLES_SCHEMA), documents(
        spark, examples[::-1] * 2, EXAMPLES_SCHEMA
    ).repartition(5)
    model, repartitioned_model = (
        QualityModel.fit(df, df, settings=FAST_SETTINGS) for df in train_dfs
    )
    assert (
        model.weights == repartitioned_model.weights
    ).all() and 0 < np.count_nonzero(model.weights) < 5000

    rng = random.Random(17)
    held_out = [
        *make_labelled_examples(18, 120),
        (120, random_text(rng, 20_000) + " | junk" * 60_000, 0),
        (121, random_text(rng, 80_000), 1),
    ]
    edge_cases = [
        (-1, None, None),
        (-2, "", None),
        (-2, "", None),
        (None, "no id", None),
    ]
    scores = sorted(
        rows(model.score(documents(spark, edge_cases + held_out, EXAMPLES_SCHEMA)))
    )
    assert [int(score >= 0.5) for _, score in scores[3:]] == [
        label for *_, label in held_out
    ]
    assert len({score for _, score in scores[:3]}) == 1 and all(
        0 <= score <= 1 for _, score in scores
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    examples_df = documents(spark, make_labelled_examples(19, 100), EXAMPLES_SCHEMA)
    sample, repartitioned_sample = (
        sorted(rows(labelled_texts(df, df, "quality", 30, "doc_id", "text")))
        for df in (examples_df, examples_df.repartition(4))
    )
    assert sample == repartitioned_sample and len(sample) == 30


def test_model_trained_without_labels_scores_one_half(spark):
    empty_df = documents(spark, [], EXAMPLES_SCHEMA)
    model = QualityModel.fit(empty_df, empty_df, settings=FAST_SETTINGS)
    assert (
        rows(model.score(documents(spark, [(1, "text")]))) == [(1, 0.5)]
        and rows(model.score(empty_df)) == []
    )
