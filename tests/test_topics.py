"""Test that topic models recover the ground-truth themes of synthetic speeches."""

import hashlib
import math
import statistics
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from rostrum.analyses import topics
from rostrum.analyses.topics import CorpusTopics
from rostrum.models.topic_model import ONLINE_TOPICS, TopicModel, TopicSettings
from rostrum.operators.reports import create_small_dataframe
from rostrum.plans import topics as jobs
from rostrum.sources.model_store import load_or_fit
from tests import brute_force, parliament
from tests.comparing import assert_same_rows, rows
from tests.parliament import THEMES, to_dataframe, make_synthetic_speeches, make_speech

FOUR_TOPICS = TopicSettings(topics=4, iterations=25)
SPEECHES = make_synthetic_speeches(200) + [
    make_speech(-1, text=""),
    make_speech(-2, text="unheard"),
    make_speech(-3, text=None),
]


@pytest.fixture(scope="module")
def fitted(spark):
    return CorpusTopics.fit(
        to_dataframe(spark, repeat_texts(SPEECHES)), ["speech_id"], FOUR_TOPICS
    )


def repeat_texts(speeches):
    """Repeat each speech's text five times so that its term counts outweigh the prior."""
    return [
        row | {"speech_processed": (text := row["speech_processed"]) and f"{text} " * 5}
        for row in speeches
    ]


def words_by_topic(top_terms):
    words = defaultdict(list)
    for row in top_terms.orderBy("rank").collect():
        words[row.topic].append(row.term)
    return words


def theme_of(words):
    (theme_id,) = [
        index for index, theme in enumerate(THEMES) if set(words) <= set(theme)
    ]
    return theme_id


def test_each_topic_recovers_one_ground_truth_theme(fitted):
    assert sorted(map(theme_of, words_by_topic(fitted.top_terms()).values())) == [
        0,
        1,
        2,
        3,
    ]
    actual = sorted(rows(fitted.top_terms()))
    assert [row[:2] for row in actual] == [
        (topic, rank) for topic in range(4) for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_log_perplexity_is_negative_log_likelihood_per_unit_weight(fitted):
    speeches_with_text = [
        row for row in repeat_texts(SPEECHES) if row["speech_processed"] is not None
    ]
    total_weight = sum(
        sum(vector.values())
        for vector in brute_force.profiles(speeches_with_text, "speech_id")[0].values()
    )
    log_likelihood, log_perplexity = fitted.bounds
    assert -math.inf < log_likelihood < 0 and log_perplexity == approx(
        -log_likelihood / total_weight
    )


def test_held_out_bound_is_additive_over_documents_and_below_max_likelihood(fitted):
    bound, _ = fitted.model.held_out_bounds(fitted.corpus)
    doubled_corpus_bound, _ = fitted.model.held_out_bounds(
        replace(fitted.corpus, rows=fitted.corpus.rows.union(fitted.corpus.rows))
    )
    assert doubled_corpus_bound == approx(2 * bound)
    weights = fitted.model.term_topic_weights()
    max_term_log_probs = np.log((weights / weights.sum(axis=0)).max(axis=1))
    max_log_likelihood = sum(
        row.weights.dot(max_term_log_probs) for row in fitted.corpus.rows.collect()
    )
    assert 1.3 * max_log_likelihood < bound < max_log_likelihood


def test_dominant_topic_matches_speech_theme(fitted):
    themes = {
        topic: theme_of(words)
        for topic, words in words_by_topic(fitted.top_terms()).items()
    }
    shares = defaultdict(dict)
    for speech_id, topic, share in rows(fitted.mixtures()):
        shares[speech_id][topic] = share
    assert -3 not in shares and set(shares[-1].values()) == set(
        shares[-2].values()
    ) == {0.0}
    for row in SPEECHES[:200]:
        mixture = shares[row["speech_id"]]
        assert sum(mixture.values()) == approx(1)
        assert themes[max(mixture, key=mixture.get)] == theme_of(
            brute_force.terms(row)[1:]
        )


def test_topics_are_independent_of_row_order_and_partitioning(spark, fitted):
    shuffled = CorpusTopics.fit(
        to_dataframe(spark, repeat_texts(SPEECHES)[::-1]).repartition(3),
        settings=FOUR_TOPICS,
    )
    assert_same_rows(rows(shuffled.top_terms()), rows(fitted.top_terms()))


def test_save_and_load_preserve_topics_and_mixtures(fitted, tmp_path):
    fitted.model.save(str(tmp_path / "model"))
    loaded = replace(fitted, model=TopicModel.load(str(tmp_path / "model")))
    assert_same_rows(
        rows(loaded.with_words(loaded.mixtures())),
        rows(fitted.with_words(fitted.mixtures())),
    )


def test_zero_idf_corpus_has_no_topics_unless_tfidf_is_disabled(spark):
    speeches = to_dataframe(
        spark, [make_speech(speech_id, text="hear hear") for speech_id in range(5)]
    )
    tfidf_fit = CorpusTopics.fit(speeches)
    assert rows(tfidf_fit.top_terms()) == rows(topics.topics_by_year(speeches)) == []
    assert_same_rows(
        rows(tfidf_fit.mixtures()), [(topic, 0.0) for topic in range(10)] * 5
    )
    count_fit = CorpusTopics.fit(
        speeches, settings=replace(ONLINE_TOPICS, topics=2, iterations=2), tfidf=False
    )
    assert [row[:4] for row in sorted(rows(count_fit.top_terms()))] == [
        (0, 1, "hear", 1.0),
        (1, 1, "hear", 1.0),
    ]


def test_zero_idf_term_ranks_last_and_no_cached_rdds_leak(spark):
    speeches = to_dataframe(
        spark,
        [make_speech(n, text=["order a b", "order c d"][n % 2]) for n in range(8)],
    )
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = rows(
        topics.topics_overall_and_yearly(speeches, TopicSettings(iterations=3))
    )
    assert Counter(row[0] for row in actual) == {"all": 50, "2008": 50}
    assert {row[3:5] for row in actual if row[2] == 5} == {("order", 0.0)}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_saved_model_is_reused_without_refitting(spark, fitted, tmp_path, monkeypatch):
    load_or_fit(spark, f"{tmp_path}/work/model", TopicModel.load, lambda: fitted.model)
    monkeypatch.delattr(TopicModel, "fit")
    data_dir = parliament.write_tables(tmp_path, speeches=repeat_texts(SPEECHES))
    actual = rows(jobs.corpus_topics(spark, data_dir, f"{tmp_path}/work"))
    assert_same_rows(actual, rows(fitted.top_terms()))


def test_overall_and_yearly_topics_use_same_tfidf_weights(spark):
    dates = {
        "red": "1/1/0099",
        "blue": "1/1/0099",
        "green": "1/1/2009",
        "Ωmega": "undated",
    }
    speeches = [
        row | {"sitting_date": dates[row["political_party"]]}
        for row in repeat_texts(SPEECHES[:202])
    ]
    result_df = topics.topics_overall_and_yearly(
        to_dataframe(spark, speeches), FOUR_TOPICS
    )
    weights, _ = brute_force.profiles(speeches, "speech_id")
    themes = {"all": {0, 1, 2, 3}, "0099": {0, 1}, "2009": {2}}
    metrics = rows(
        result_df.select(
            "scope", "documents", "total_weight", "log_likelihood", "log_perplexity"
        ).distinct()
    )
    assert sorted(row[0] for row in metrics) == sorted(themes)
    for scope, document_count, total_weight, log_likelihood, log_perplexity in metrics:
        scope_vectors = [
            weights[row["speech_id"],]
            for row in speeches
            if scope in ("all", row["sitting_date"][-4:])
        ]
        assert (document_count, total_weight) == (
            len(scope_vectors),
            approx(sum(sum(vector.values()) for vector in scope_vectors)),
        )
        assert 0 < log_perplexity == approx(-log_likelihood / total_weight)
        assert (
            set(
                map(
                    theme_of,
                    words_by_topic(result_df.filter(result_df.scope == scope)).values(),
                )
            )
            == themes[scope]
        )


def test_yearly_topics_use_only_terms_from_that_year(spark):
    dates = {
        "red": "1/1/2007",
        "blue": "1/1/2007",
        "green": "1/1/2009",
        "Ωmega": "undated",
    }
    speeches = [
        row | {"sitting_date": dates[row["political_party"]]}
        for row in repeat_texts(SPEECHES[:200])
    ]
    speeches += [
        make_speech(-1, date="1/1/2007", text=""),
        make_speech(-2, date="1/1/2010", text="unheard"),
    ]
    speeches += [make_speech(-3, date="1/1/2011", text="tax0 tax1")]
    result_df = topics.topics_by_year(
        to_dataframe(spark, speeches), TopicSettings(topics=2, iterations=20)
    )

    assert sorted(
        map(theme_of, words_by_topic(result_df.filter("year = 2007")).values())
    ) == [0, 1]
    assert list(
        map(theme_of, words_by_topic(result_df.filter("year = 2009")).values())
    ) == [2, 2]
    assert (
        list(map(sorted, words_by_topic(result_df.filter("year = 2011")).values()))
        == [["tax0", "tax1"]] * 2
    )
    document_counts = Counter(map(brute_force.year, speeches))
    metrics = rows(result_df.select("year", "documents", "log_likelihood").distinct())
    assert sorted(row[:2] for row in metrics) == [
        (year, document_counts[year]) for year in (2007, 2009, 2011)
    ]
    assert all(-math.inf < row[2] < 0 for row in metrics)


def test_topics_link_to_previous_calendar_year(spark):
    topic_words = {
        (2007, 0): "a b",
        (2007, 1): "b c",
        (2008, 0): "c b",
        (2008, 1): "b x",
        (2008, 2): "y z",
        (2010, 0): "c b",
    }
    terms = [
        (*topic, rank, term)
        for topic, words in topic_words.items()
        for rank, term in enumerate(words.split())
    ]
    linked_df = topics.link_topics(
        create_small_dataframe(
            spark, terms, "year int, topic int, rank int, term string"
        )
    )
    expected_links = {(2008, 0): (1, 2), (2008, 1): (0, 1)}
    assert sorted(rows(linked_df)) == [
        (*topic, words, *expected_links.get(topic, (None, 0)))
        for topic, words in topic_words.items()
    ]


def test_lineage_links_recurring_themes_across_consecutive_years(spark):
    actual = rows(
        topics.topic_lineage(
            to_dataframe(spark, SPEECHES),
            replace(ONLINE_TOPICS, topics=4, iterations=10),
        )
    )
    assert sorted(row[:2] for row in actual) == [
        (year, n) for year in (2007, 2008, 2009, 2011) for n in range(4)
    ]
    assert {
        year for year, *_, shared_term_count in actual if shared_term_count >= 5
    } == {2008, 2009}
    assert {row[3:] for row in actual if row[0] in (2007, 2011)} == {(None, 0)}


def test_too_few_topics_increase_held_out_perplexity(spark):
    two_topics, eight_topics = sorted(
        topics.select_topic_count(to_dataframe(spark, SPEECHES), (2, 8)).collect()
    )
    assert (two_topics.chosen, eight_topics.chosen) == (False, True)
    assert two_topics.held_out_weight == eight_topics.held_out_weight
    assert (
        two_topics.log_perplexity
        > eight_topics.log_perplexity
        == approx(-eight_topics.log_likelihood / eight_topics.held_out_weight)
    )


def test_topic_word_usage_counts_are_exact(spark, awkward_dir, tmp_path):
    actual = rows(jobs.topic_word_usage(spark, awkward_dir, str(tmp_path)))
    words = words_by_topic(spark.read.parquet(*map(str, tmp_path.glob("topics-*"))))
    expected = Counter(
        (level, row[column], topic, " ".join(words[topic]))
        for row in parliament.make_edge_case_speeches()
        for level, column in (("member", "member_name"), ("party", "political_party"))
        for term in brute_force.terms(row)
        for topic in range(10)
        if row[column] is not None and term in words[topic]
    )
    assert actual == sorted(
        ((*key, count) for key, count in expected.items()),
        key=lambda r: (*r[:2], -r[4], r[2]),
    )


def test_each_sample_document_gets_unique_id_and_mixture(spark, awkward_dir):
    shares_by_document = defaultdict(list)
    for doc_id, year, digest, _, share, _ in sorted(
        rows(jobs.sample_topic_mixtures(spark, awkward_dir))
    ):
        shares_by_document[doc_id, year, digest].append(share)
    speeches_with_text = [
        row
        for row in parliament.make_edge_case_tables()["speech_sample"]
        if row["speech_processed"] is not None
    ]
    expected = [
        (
            brute_force.year(row),
            hashlib.md5(row["speech_processed"].encode()).hexdigest(),
        )
        for row in speeches_with_text
    ]
    assert Counter(key[1:] for key in shares_by_document) == Counter(expected)
    assert len({key[0] for key in shares_by_document}) == len(speeches_with_text)
    shares_by_digest = {
        digest: shares for (*_, digest), shares in shares_by_document.items()
    }
    for (*_, digest), shares in shares_by_document.items():
        assert (
            len(shares) == 10
            and sum(shares) in (0, approx(1))
            and shares == approx(shares_by_digest[digest])
        )


def test_party_year_shares_sum_to_one_and_correlate_with_word_rates(spark, awkward_dir):
    speeches_with_text = [
        row
        for row in parliament.make_edge_case_speeches()
        if row["speech_processed"] is not None
    ]
    weights, _ = brute_force.profiles(speeches_with_text, "speech_id")
    groups = defaultdict(list)
    for row in speeches_with_text:
        if weights[row["speech_id"],] and None not in (
            group := (row["political_party"], brute_force.year(row))
        ):
            groups[group].append(row)
    result_df = jobs.topic_shares(spark, awkward_dir)
    totals_df = result_df.groupBy("political_party", "year", "documents").sum("share")
    assert_same_rows(
        rows(totals_df),
        [(*group, len(speeches), 1.0) for group, speeches in groups.items()],
    )

    shares = result_df.collect()
    rates = [
        brute_force.word_rate(groups[row.political_party, row.year], row.topic_words)
        for row in shares
    ]
    assert statistics.correlation(rates, [row.share for row in shares]) > 0.4
