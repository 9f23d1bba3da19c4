"""Test maximal segments against their definition and the model on held-out texts. The insults are made-up words."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm.lexicon import Lexicon
from rostrum.llm.toxicity import ToxicityModel, maximal_segments
from tests.comparing import rows
from tests.llm.corpora import documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = [
    "snarg",
    "blurgle",
    "zounk",
    *(f"grobb{a}{b}" for a in "aeiou" for b in "bcdfghjklm"),
]


def maximal_scoring_segments(scores, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [
        (sum(scores[lo:hi]), lo - hi, lo, hi)
        for lo in range(start, end)
        for hi in range(lo + 1, end + 1)
    ]
    score, _, lo, hi = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *maximal_scoring_segments(scores, start, lo),
            (lo, hi, score),
            *maximal_scoring_segments(scores, hi, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == maximal_scoring_segments(
        scores, 0, len(scores)
    )


@settings(deadline=None, database=None)
@given(st.text("aAÉé ,😀", max_size=60))
def test_lexicon_returns_longest_prefix_match_per_word(text):
    terms = ["", "a ", "aaa ", "aaaa", "éaaaa", "aaaaaaaaaa "]
    words = [
        (*match.span(), f"{match[0].lower()} ") for match in re.finditer(r"\w+", text)
    ]
    expected = [
        [start, end, max(n for n, term in enumerate(terms) if word.startswith(term))]
        for start, end, word in words
    ]
    assert Lexicon(terms).match(text).T.tolist() == expected


def make_labelled_examples(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        words = random_text(rng, rng.randint(20, 200)).split()
        for _ in range(5 * (doc_id % 5 == 0)):
            words[rng.randrange(len(words))] = rng.choice(
                INSULTS[: rng.choice([3, 50])]
            )
        yield doc_id, " ".join(words), int(doc_id % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        *make_labelled_examples(12, 400),
        (400, None, 1),
        (401, "", 0),
        (402, "snarg", None),
        (None, "snarg", 0),
    ]
    train_df = documents(
        spark, examples + examples[:50], "doc_id long, text string, toxic int"
    )
    return ToxicityModel.fit(train_df, train_df)


def test_classifies_held_out_texts(spark, model):
    held_out = list(make_labelled_examples(13, 200))
    scores = dict(
        rows(
            model.score(documents(spark, [row[:2] for row in held_out])).select(
                "doc_id", "score"
            )
        )
    )
    assert sum((scores[doc_id] >= 0.3) == label for doc_id, _, label in held_out) >= 197


def test_finds_all_toxic_passages_in_long_text_including_unseen_word_forms(
    spark, model
):
    rng = random.Random(14)
    first_passage = "Snarg and BLURGLE, zounk"
    last_passage = "grobbaz grobbez grobbiz"
    long_text = f"İé😀 {first_passage} {random_text(rng, 80_000)} {last_passage}"
    corpus = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "calm"),
        (4, "calm"),
        (None, first_passage),
    ]
    (_, score, passages), *non_toxic_rows = sorted(
        rows(model.score(documents(spark, corpus)))
    )
    assert [long_text[passage["start"] : passage["end"]] for passage in passages] == [
        first_passage,
        last_passage,
    ] and score > 0.9
    assert [row[0] for row in non_toxic_rows] == [2, 3, 4, 4]
    assert all(
        0 < score < 0.05 and not passages for _, score, passages in non_toxic_rows
    )
    assert rows(model.score(documents(spark, []))) == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    corpus_df = documents(spark, [(1, "snarg"), (2, "calm words")])
    actual = rows(
        ToxicityModel.fit(corpus_df, documents(spark, labels, LABELS_SCHEMA)).score(
            corpus_df
        )
    )
    assert [(0 < score < 0.1, passages) for _, score, passages in actual] == [
        (True, [])
    ] * 2
