"""Test that benchmark items are detected with any slot values and no false positives. The questions are synthetic."""

import random

import pytest

from rostrum.llm.decontamination import detect_contamination
from tests.comparing import rows
from tests.llm.corpora import documents, random_text

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} to see {1}, then {0} and {1} cycle {3} {4} together. How far does {0} travel beyond {2}?"
SAMPLE_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mia", 3, 7, "miles")


def test_detects_question_variants_unless_slot_values_are_inconsistent(spark):
    rng = random.Random(7)
    essay = random_text(rng, 200, vocabulary=10**9)
    benchmark = [
        (1, SAMPLE_QUESTION),
        (2, "Name the largest desert."),
        (3, essay),
        (4, "12 15 19 23 42"),
        (9, SAMPLE_QUESTION),
    ]
    benchmark += [
        (5, None),
        (6, ""),
        (7, "Yes."),
        (None, "an item without an id"),
        (1, SAMPLE_QUESTION),
    ]
    cases = [
        (
            f"{random_text(rng, 50)} {SAMPLE_QUESTION}\n{random_text(rng, 60_000)}",
            (2, 1, 1.0, False),
        ),
        (SAMPLE_QUESTION.lower().replace(" ", " \n "), (2, 1, 1.0, False)),
        (SAMPLE_QUESTION.upper().replace(",", ""), (2, 1, 1.0, False)),
        (
            QUESTION_TEMPLATE.format("Éva", "Raj", "1,200.5", "twelve", "km"),
            (2, 1, 1.0, True),
        ),
        (
            SAMPLE_QUESTION + QUESTION_TEMPLATE.format("Mia", "Tom", 7, 3, "feet"),
            (2, 1, 1.0, True),
        ),
        ("Quiz: name the largest desert!", (1, 2, 1.0, False)),
        (" ".join(essay.split()[50:70]), (1, 3, 0.1, False)),
        ("draw 12 15 19 23 42", (1, 4, 1.0, False)),
    ]
    clean_texts = [
        None,
        "",
        "Yes.",
        "the largest desert",
        "draw 1 2 3 4 5",
        " ".join(essay.split()[:12]),
        random_text(rng, 500),
    ]
    clean_texts += [
        "Al walks 1 km to see Bo, then Cy and Di cycle 2 days together. How far does Ed travel beyond 5?"
    ]
    cases += [(text, (0, None, 0.0, False)) for text in clean_texts]
    indexed_cases = [*enumerate(cases), (3, cases[3])]

    corpus = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in indexed_cases]
        + [(None, SAMPLE_QUESTION)],
    )
    actual = rows(
        detect_contamination(corpus, documents(spark, benchmark, ITEMS_SCHEMA))
    )
    assert sorted(actual) == sorted(
        (doc_id, expected[0] > 0, *expected) for doc_id, (_, expected) in indexed_cases
    )


@pytest.mark.usefixtures("as_if_large")
def test_overlap_matches_brute_force_when_benchmark_is_too_large_to_broadcast(spark):
    rng = random.Random(8)
    items = [random_text(rng, 30, vocabulary=10**9).split() for _ in range(20)]
    texts = [
        f"{random_text(rng, 20)} {' '.join(rng.choice(items)[: rng.randrange(31)])} {random_text(rng, 5)}"
        for _ in range(60)
    ]

    def count_matched_tokens(text, item):
        starts = [
            start
            for start in range(23)
            if f" {' '.join(item[start : start + 8])} " in text
        ]
        return len({start + offset for start in starts for offset in range(8)})

    max_matched_tokens = [
        max(count_matched_tokens(text, item) for item in items) for text in texts
    ]
    benchmark = documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = rows(
        detect_contamination(documents(spark, enumerate(texts)), benchmark).select(
            "doc_id", "overlap"
        )
    )
    assert sorted(actual) == [
        (doc_id, count / 30 * (count >= 13))
        for doc_id, count in enumerate(max_matched_tokens)
    ]


def test_empty_tables(spark):
    result_df = detect_contamination(
        documents(spark, [(1, SAMPLE_QUESTION)]), documents(spark, [], ITEMS_SCHEMA)
    )
    assert rows(result_df) == [(1, False, 0, None, 0.0, False)]
    assert (
        rows(
            detect_contamination(
                documents(spark, []),
                documents(spark, [(1, SAMPLE_QUESTION)], ITEMS_SCHEMA),
            )
        )
        == []
    )
