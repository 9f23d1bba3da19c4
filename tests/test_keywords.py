"""Tests for YAKE keyword extraction on raw text against a brute-force reference."""

import pytest

from rostrum.analyses.corpus import stop_terms
from rostrum.operators import yake
from rostrum.plans.keywords import raw_speech_keywords_yake
from rostrum.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, rows
from tests.parliament import EDGE_CASE_RAW_TEXTS, to_dataframe, make_speech

# Synthetic test data.
RAW_TEXTS = [
    "The Bank of Arden lent 3.5 million. Why did the Bank of Arden lend it? The NBA (not the bank) knows.",
    '"Order!" said the Chair; order, order.\nΗ Βουλή ψηφίζει. Дума\u00a0решает — well-known, isn\'t it…',
    "The of the. 12 13",
]


def expected_keywords(texts, stop_words):
    return [
        (speech_id, rank, *keyword)
        for speech_id, text in texts
        for rank, keyword in enumerate(
            brute_force.raw_yake(text or "", stop_words), start=1
        )
    ]


def test_raw_keywords_match_brute_force_on_sample_data(spark, sample_dir):
    stop_words = {
        word.lower()
        for (word,) in rows(read_table(spark, sample_dir, "stop_words"))
        if word
    }
    texts = rows(
        read_table(spark, sample_dir, "speeches").select("speech_id", "speech")
    )
    assert_same_rows(
        rows(raw_speech_keywords_yake(spark, sample_dir)),
        expected_keywords(texts, stop_words),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("unspoken", [0, 500])
def test_raw_keywords_match_brute_force_on_edge_cases(spark, unspoken):
    texts = list(enumerate(RAW_TEXTS + EDGE_CASE_RAW_TEXTS))
    stop_words = ["The", "of", "it", None, *(f"unspoken{i}" for i in range(unspoken))]
    stop_terms_df = stop_terms(
        to_dataframe(spark, [{"word": word} for word in stop_words], "stop_words")
    )
    actual = rows(
        yake.raw_text_keywords(
            to_dataframe(spark, [make_speech(n, speech=text) for n, text in texts]),
            stop_terms_df,
        )
    )
    assert_same_rows(actual, expected_keywords(texts, {"the", "of", "it"}))
    assert min(actual)[:3] == (0, 1, "bank of arden")
