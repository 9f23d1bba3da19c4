"""Tests for stop-word removal and for approximate results that have no exact SQL equivalent."""

import math
import random
from collections import defaultdict

import pytest

from rostrum.analyses import corpus
from rostrum.plans.corpus import remove_stop_words, speech_length_quantiles
from rostrum.sources.tables import read_table
from tests import brute_force, parliament
from tests.comparing import assert_same_rows, rows
from tests.parliament import to_dataframe, make_speech


def test_remove_stop_words_exports_full_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    texts = dict(
        rows(
            remove_stop_words(spark, awkward_dir, str(tmp_path)).select(
                "speech_id", "speech_processed"
            )
        )
    )
    (export_dir,) = tmp_path.iterdir()
    exported_df = read_table(spark, str(export_dir), "speeches")
    retained_rows = [
        row for row in parliament.make_edge_case_speeches() if row["speech_id"] in texts
    ]
    expected = [
        row | {"speech_processed": texts[row["speech_id"]]} for row in retained_rows
    ]
    assert_same_rows(
        rows(exported_df), rows(to_dataframe(spark, expected).replace("", None))
    )

    second_pass_df = corpus.remove_stop_words(
        exported_df, read_table(spark, awkward_dir, "stop_words")
    )
    assert rows(second_pass_df.select("removed_terms")) == [(0,)] * len(texts)


@pytest.mark.usefixtures("as_if_large")
def test_stop_list_too_large_to_broadcast_gives_same_result(spark, awkward_speeches):
    def run_with_stop_words(words):
        stop_words_df = to_dataframe(
            spark, [{"word": word} for word in words], "stop_words"
        )
        return rows(corpus.remove_stop_words(awkward_speeches, stop_words_df))

    unused_words = [f"unspoken{i}" for i in range(500)]
    assert_same_rows(
        run_with_stop_words(["order", "echo", *unused_words]),
        run_with_stop_words(["order", "echo"]),
    )


@pytest.mark.usefixtures("as_if_large")
def test_document_parts_respect_byte_budget_and_concatenate_to_full_document(spark):
    rng = random.Random(10)
    hot_key_rows = [
        make_speech(10**9 + n, "chair", text="ναι " * rng.randrange(60))
        for n in range(300)
    ]
    speeches_df = to_dataframe(
        spark, parliament.make_edge_case_speeches() + hot_key_rows
    )
    max_speech_bytes = max(
        len((text or "").encode())
        for (text,) in rows(speeches_df.select("speech_processed"))
    )
    parts = defaultdict(list)
    for member, _, _, document in rows(
        corpus.document_parts(speeches_df, ["member_name"], 500).orderBy("part")
    ):
        assert len(document.encode()) < 500 + max_speech_bytes
        parts[member].append(document)
    assert len(parts["chair"]) > 100
    full_documents = {
        member: text
        for member, text_count, text in rows(
            corpus.group_documents(speeches_df, ["member_name"])
        )
        if text_count
    }
    assert {
        member: " ".join(texts) for member, texts in parts.items()
    } == full_documents


def test_length_quantiles_are_within_rank_error_bounds(spark, awkward_dir):
    lengths = defaultdict(list)
    for row in parliament.make_edge_case_speeches():
        group_key = row["political_party"], brute_force.year(row)
        if None not in (*group_key, row["speech_processed"]):
            lengths[group_key].append(len(brute_force.terms(row)))

    actual = rows(speech_length_quantiles(spark, awkward_dir))
    assert {row[:2] for row in actual} == lengths.keys()
    for party, year, count, max_length, *estimates in actual:
        sorted_lengths = sorted(lengths[party, year])
        assert (count, max_length) == (len(sorted_lengths), sorted_lengths[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                sorted_lengths[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_lengths[min(max_rank, count) - 1]
            )
