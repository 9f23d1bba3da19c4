"""Test term, phrase, sentence and year extraction, and parity with MLlib's feature transformers."""

import random

from pyspark.ml.feature import IDF, CountVectorizer, NGram, RegexTokenizer
from pyspark.sql import functions as F

from rostrum.analyses import keywords, terms
from rostrum.analyses.corpus import complete_speeches
from rostrum.functions import dates, text
from rostrum.models.vectorizer import Vectorizer, vector_entries
from rostrum.operators.reports import create_small_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows, rows
from tests.parliament import EDGE_CASE_DATES


def evaluate(spark, column_fn, values):
    return list(
        spark.range(1)
        .select([column_fn(F.lit(value).cast("string")) for value in values])
        .first()
    )


def test_terms_split_on_spaces_only(spark):
    actual = evaluate(
        spark, text.terms, [" A  b\tc d\u00a0e f\ng ", "ΟΔΟΣ ΣΟΦΟΣ", "", None]
    )
    assert actual == [["a", "b\tc", "d\u00a0e", "f\ng"], ["οδος", "σοφος"], [], None]


def test_sentences_split_on_punctuation_followed_by_whitespace(spark):
    (actual,) = evaluate(
        spark, text.sentences, [" Up 3.5 points... Why?!\nNo\nreason (none.) given. "]
    )
    assert actual == ["Up 3.5 points...", "Why?!", "No\nreason (none.) given."]


def test_tokenizer_splits_only_leading_and_trailing_punctuation(spark):
    (actual,) = evaluate(spark, text.tokens, ['(3.5), a,b "c." ?!'])
    assert actual == ["(", "3.5", ")", ",", "a,b", '"c."', "?", "!"]


def test_random_text_tokenization_matches_brute_force(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices('aB3é😀"  \t\n\r\u00a0()?!.,', k=rng.randrange(25)))
        for _ in range(2000)
    ]
    speeches = create_small_dataframe(
        spark, enumerate(texts), "speech_id bigint, speech string"
    )
    expected = [
        (speech_id, *token)
        for speech_id, speech_text in enumerate(texts)
        for token in brute_force.sentence_tokens(speech_text)
    ]
    assert_same_rows(rows(keywords.sentence_tokens(speeches)), expected)


def test_tokenizer_handles_very_long_words_and_punctuation_runs(spark):
    (actual,) = evaluate(spark, text.tokens, ["a." * 100_000 + "." * 100_000])
    assert actual == ["a." * 99_999 + "a"] + ["."] * 100_001


def test_edge_case_dates_parse_to_year_or_null(spark):
    assert evaluate(spark, dates.year, EDGE_CASE_DATES) == [
        brute_force.year({"sitting_date": date}) for date in EDGE_CASE_DATES
    ]


def test_terms_and_phrases_match_mllib(awkward_speeches):
    documents = terms.text_documents(awkward_speeches)
    documents = RegexTokenizer(
        pattern=" ", inputCol="speech_processed", outputCol="tokens"
    ).transform(documents)
    documents = NGram(n=3, inputCol="tokens", outputCol="ngrams").transform(documents)
    for row in documents.withColumn("phrases", text.phrases(F.col("terms"))).collect():
        assert (row.terms, row.phrases or []) == (row.tokens, row.ngrams)


def test_tfidf_matches_mllib(spark, awkward_speeches):
    documents = terms.text_documents(awkward_speeches)
    count_model = CountVectorizer(
        inputCol="terms", outputCol="tf", minDF=3, vocabSize=5000
    ).fit(documents)
    term_counts_df = count_model.transform(documents)
    vocabulary = count_model.vocabulary
    expected = [
        (row.speech_id, vocabulary[index], float(weight))
        for row in IDF(inputCol="tf", outputCol="tfidf")
        .fit(term_counts_df)
        .transform(term_counts_df)
        .collect()
        for index, weight in zip(row.tfidf.indices, row.tfidf.values, strict=True)
    ]
    assert_same_rows(
        rows(terms.tfidf(awkward_speeches).select("speech_id", "term", "weight")),
        expected,
    )

    vectorizer = Vectorizer.fit(documents)
    entries_df = vector_entries(vectorizer.transform(documents), ["speech_id"]).join(
        vectorizer.table(spark), "term_id"
    )
    assert_same_rows(rows(entries_df.select("speech_id", "term", "weight")), expected)
