"""Test analyses against hand-computed results for twelve synthetic speeches."""

import math

import pytest
from pytest import approx

from rostrum.analyses import corpus, drift, keywords, lexicon, similarity, terms
from rostrum.operators.vocabulary import VocabularyLimits
from tests.comparing import rows
from tests.parliament import to_dataframe, make_speech

UNFILTERED_VOCABULARY_LIMITS = VocabularyLimits(min_df=1)


@pytest.fixture(scope="module")
def speeches(spark):
    return to_dataframe(
        spark,
        [
            make_speech(1, "ann", "red", "05/03/2007", "tax cut tax cut now"),
            make_speech(2, "ann", "red", "06/03/2007", "tax cut now farm"),
            make_speech(3, "ann", "red", "07/03/2007", "farm aid"),
            make_speech(4, "ann", "red", "01/01/2009", "debt debt loan now"),
            make_speech(5, "bob", "blue", "31/12/2008", "farm aid farm aid now"),
            make_speech(6, "bob", "blue", "10/05/2010", "farm aid now"),
            make_speech(7, "cy", "blue", "02/02/2008", "tax debt now"),
            make_speech(8, "cy", "red", "10/05/2010", "debt loan tax now"),
            make_speech(9, "dee", "green", "10/05/2010", "now"),
            make_speech(10, None, "green", "10/05/2010", "loan loan"),
            make_speech(11, "bob", "blue", "2010", "Farm  aid"),
            make_speech(12, "dee", "green", "11/05/2010", None),
        ],
    )


def close_to(value):
    return approx(value, abs=1e-6)


def test_vocabulary_is_ordered_by_count_then_term(speeches):
    assert rows(terms.vocabulary(speeches).orderBy("term_id")) == [
        ("now", 0, 8, 8, close_to(0.287682)),
        ("farm", 1, 6, 5, close_to(0.693147)),
        ("aid", 2, 5, 4, close_to(0.875469)),
        ("tax", 3, 5, 4, close_to(0.875469)),
        ("debt", 4, 4, 3, close_to(1.098612)),
        ("loan", 5, 4, 3, close_to(1.098612)),
    ]


def test_vocabulary_size_limit_breaks_ties_alphabetically(speeches):
    vocabulary = terms.vocabulary(speeches.repartition(5), VocabularyLimits(size=3))
    assert {row.term for row in vocabulary.collect()} == {"now", "farm", "aid"}


def test_jaccard_threshold_is_exclusive(speeches):
    result_df = similarity.similar_members(
        speeches, "jaccard", 0.5, limits=UNFILTERED_VOCABULARY_LIMITS
    )
    assert rows(result_df) == [("cy", "blue", "cy", "red", close_to(1 / 3))]


def test_euclidean_pairs_include_zero_vectors_and_are_sorted_by_distance(speeches):
    assert rows(
        similarity.similar_members(
            speeches, "euclidean", 0.7, limits=UNFILTERED_VOCABULARY_LIMITS
        )
    ) == [
        ("cy", "blue", "dee", "green", close_to(0.573414)),
        ("cy", "blue", "cy", "red", close_to(0.693147)),
    ]


def test_pairs_across_halves_only(speeches):
    result_df = similarity.similar_members(
        speeches,
        "euclidean",
        100,
        across_halves=True,
        limits=UNFILTERED_VOCABULARY_LIMITS,
    )
    expected = [(a, b) for a in ("ann", "bob") for b in ("cy", "cy", "dee")]
    assert sorted(rows(result_df.select("member_a", "member_b"))) == expected


@pytest.mark.parametrize(
    ("by_rank", "expected"),
    [
        (False, [("ann", 0.0), ("cy", 0.706901), ("bob", 1.0)]),
        (True, [("ann", 0.164835), ("bob", 0.5), ("cy", 0.893120)]),
    ],
)
def test_drift(speeches, by_rank, expected):
    ranked_df = drift.language_drift(
        speeches, ["member"], by_rank=by_rank, limits=UNFILTERED_VOCABULARY_LIMITS
    ).orderBy("rank")
    assert rows(ranked_df.select("entity", "cosine")) == [
        (member, close_to(cosine)) for member, cosine in expected
    ]


@pytest.mark.parametrize(
    ("floor", "expected"),
    [
        (
            False,
            [
                ("cut", 0.863046),
                ("tax", 0.863046),
                ("aid", 0.693147),
                ("farm", 0.575364),
                ("now", 0.575364),
            ],
        ),
        (
            True,
            [
                ("aid", 0.693147),
                ("cut", 0.0),
                ("farm", 0.0),
                ("now", 0.0),
                ("tax", 0.0),
            ],
        ),
    ],
)
def test_tfidf_keywords_for_single_slice(speeches, floor, expected):
    slices = keywords.slices(
        corpus.slice_speeches(speeches, member_name="ann", year=2007), ["member"]
    )
    result_df = keywords.tfidf_keywords(slices, floor=floor).orderBy("rank")
    assert rows(result_df.select("keyword", "score")) == [
        (keyword, close_to(score)) for keyword, score in expected
    ]


@pytest.mark.parametrize(("reward_recurrence", "factor"), [(True, 1 / 2), (False, 2)])
def test_yake_scores_are_aggregated_across_speeches(spark, reward_recurrence, factor):
    word_score = math.log(math.log(3)) / 2
    slices = keywords.slices(
        to_dataframe(spark, [make_speech(1, text="now"), make_speech(2, text="NOW")]),
        ["member"],
    )
    result_df = keywords.yake_keywords(slices, reward_recurrence=reward_recurrence)
    assert rows(result_df) == [
        (
            "member",
            "ann",
            2008,
            1,
            "now",
            approx(factor * word_score / (1 + word_score)),
        )
    ]


def test_yake_keywords_cover_all_slices_of_incomplete_and_duplicate_speeches(spark):
    # Synthetic test data.
    edge_cases = [
        make_speech(1, text="now"),
        make_speech(1, text="now"),
        make_speech(1, "bob", "blue", "01/01/2009", "now"),
        make_speech(2, None, text="now"),
        make_speech(3, "cy", None, text="now"),
        make_speech(4, None, None, text="now"),
        make_speech(5, date=None, text="now"),
        make_speech(6, text=None),
        make_speech(7, text=" "),
    ]
    word_score = math.log(math.log(3)) / 2
    assert sorted(
        rows(keywords.yake_keywords(keywords.slices(to_dataframe(spark, edge_cases))))
    ) == [
        (
            level,
            entity,
            year,
            1,
            "now",
            approx(word_score / (1 + word_score) / occurrences),
        )
        for level, entity, year, occurrences in [
            ("member", "ann", 2008, 2),
            ("member", "bob", 2009, 1),
            ("member", "cy", 2008, 1),
            ("party", "blue", 2009, 1),
            ("party", "red", 2008, 3),
        ]
    ]


def test_lexicon_usage(spark, speeches):
    topic_words = ["tax cut debt", "farm aid", "debt loan"]
    entries = [
        {"topic_id": topic, "term": term}
        for topic, words in enumerate(topic_words)
        for term in words.split()
    ]
    usage_df = lexicon.usage(
        speeches, to_dataframe(spark, entries, "topic_lexicon"), ["member"]
    )
    assert sorted(rows(usage_df.drop("level"))) == [
        ("ann", 0, 8, 8),
        ("ann", 1, 3, 3),
        ("ann", 2, 3, 3),
        ("bob", 1, 8, 7),
        ("cy", 0, 4, 4),
        ("cy", 2, 3, 3),
    ]


def test_word_counts_can_group_by_any_column(speeches):
    counts_df = terms.word_counts(speeches, ["member_region"]).filter("token = 'now'")
    assert rows(counts_df) == [("member_region", "same", "now", 8)]
