"""Test that streaming results are independent of batch boundaries, arrival order, duplicates and restarts."""

import statistics
from functools import partial

import pyarrow.parquet as pq
import pytest
from pytest import approx

from rostrum.analyses.topics import CorpusTopics
from rostrum.cli import JOBS
from rostrum.models.topic_model import TopicModel, TopicSettings
from rostrum.operators.documents import with_terms
from rostrum.sources.stored_table import StoredTable
from rostrum.streaming import changes, topic_learning, tracking
from rostrum.streaming.feed import read_feed
from tests import brute_force, parliament
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.parliament import (
    to_arrow_table,
    make_delivery,
    to_dataframe,
    make_synthetic_speeches,
    make_speech,
)

TABLES = parliament.make_edge_case_tables()
FEED = TABLES["speech_feed"]


@pytest.fixture
def deliver(tmp_path):
    """Set up a data directory with an empty feed and return a function that appends a file to the feed."""
    for name in ("speeches", "topic_lexicon"):
        pq.write_table(to_arrow_table(name, TABLES[name]), tmp_path / f"{name}.parquet")
    feed_dir = tmp_path / "speech_feed.parquet"
    feed_dir.mkdir()

    def append_feed_file(deliveries):
        pq.write_table(
            to_arrow_table("speech_feed", deliveries),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        return str(feed_dir)

    return append_feed_file


def distinct_text_deliveries(spark):
    return (
        to_dataframe(spark, FEED, "speech_feed")
        .filter("NOT withdrawn AND speech_processed IS NOT NULL")
        .distinct()
    )


def stop_after_next_write(monkeypatch, run_job, method_name="upsert"):
    """Run a job and interrupt it after its next table write, before it can commit its checkpoint."""
    original_write = getattr(StoredTable, method_name)

    def write_and_raise(*args):
        original_write(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patcher.setattr(StoredTable, method_name, write_and_raise)
        run_job()


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_speeches",
        "stream_word_counts",
        "stream_top_phrases",
        "stream_lexicon_daily",
        "stream_speaker_drift",
        "refresh_vocabulary",
    ],
)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, deliver, monkeypatch, name
):
    run_job = partial(JOBS[name], spark, str(tmp_path), str(tmp_path / "work"))
    deliver(FEED[:60])
    run_job()
    deliver(FEED[60:120])
    stop_after_next_write(monkeypatch, run_job)
    deliver(FEED[120:] + FEED[50:70])
    assert_matches_sql(run_job(), name, awkward_dir)


def test_single_run_processes_multiple_micro_batches(
    spark, awkward_dir, tmp_path, deliver
):
    for deliveries in (FEED[100:], [], FEED[:100]):
        path = deliver(deliveries)
    counts_df = tracking.track_party_word_counts(
        read_feed(spark, path, batch_bytes=1), str(tmp_path / "work")
    )
    assert len(list(tmp_path.glob("work/checkpoint/commits/[0-9]*"))) == 3
    assert_matches_sql(counts_df, "stream_word_counts", awkward_dir)


def test_word_count_batch_does_not_read_stored_counts(
    spark, awkward_dir, tmp_path, deliver
):
    run_job = partial(
        JOBS["stream_word_counts"], spark, str(tmp_path), str(tmp_path / "work")
    )
    deliver(FEED[10:])
    run_job()
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("work/**/part-*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"spoilt by the test, so that reading it fails")
    deliver(FEED[:10])
    run_job()
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and assert_matches_sql(
        run_job(), "stream_word_counts", awkward_dir
    )


def test_compaction_preserves_appended_counts(
    spark, awkward_dir, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(changes, "_MAX_APPENDS", 2)
    for start in range(3):
        path = deliver(FEED[start::3])
    top_phrases_df = tracking.track_top_phrases_by_year(
        read_feed(spark, path, batch_bytes=1), str(tmp_path / "work")
    )
    assert list(tmp_path.glob("work/counts/*-full-*/year=2009"))
    assert_matches_sql(top_phrases_df, "stream_top_phrases", awkward_dir)


@pytest.mark.usefixtures("deliver")
@pytest.mark.parametrize("name", ["stream_latest_speeches", "stream_topic_mixtures"])
def test_empty_feed_returns_no_rows_and_preserves_session_config(spark, tmp_path, name):
    original_conf = spark.conf.getAll
    assert rows(JOBS[name](spark, str(tmp_path))) == []
    assert spark.conf.getAll == original_conf


def test_batch_preserves_results_for_unaffected_years(spark, tmp_path, deliver):
    def run_batch(*deliveries):
        deliver(list(deliveries))
        return sorted(
            rows(
                JOBS["stream_top_phrases"](spark, str(tmp_path), str(tmp_path / "work"))
            )
        )

    run_batch(
        *(
            make_delivery(year, 0, make_speech(year, date=f"1/1/{year}", text="a b c"))
            for year in (2007, 2008, 2009)
        )
    )
    updated_speech = make_speech(2008, date="1/1/2010", text="b c d")
    withdrawn_speech = make_speech(2009)
    actual = run_batch(
        make_delivery(1, 1, updated_speech),
        make_delivery(2, 1, withdrawn_speech, withdrawn=True),
    )
    assert actual == [(2007, 1, "a b c", 1, 1.0), (2010, 1, "b c d", 1, 1.0)]


def run_with_restart(spark, tmp_path, deliver, job_name):
    """Run a job with one restart and return its result and the path of its only saved model."""
    for deliveries in (FEED[:100], FEED[80:]):
        deliver(deliveries)
        result_df = JOBS[job_name](spark, str(tmp_path), str(tmp_path / "work"))
    (model_path,) = tmp_path.glob("work/model/*")
    return result_df, str(model_path)


def test_streaming_topic_mixtures_match_batch_inference(spark, tmp_path, deliver):
    result_df, model_path = run_with_restart(
        spark, tmp_path, deliver, "stream_topic_mixtures"
    )
    model = TopicModel.load(model_path)
    expected = rows(
        model.mixtures(
            model.weigh(with_terms(distinct_text_deliveries(spark))), ["delivery_id"]
        )
    )
    nonzero_share_ids = {delivery_id for delivery_id, _, share in expected if share}
    assert len(nonzero_share_ids) < len(expected) / 10
    shares = rows(result_df.select("delivery_id", "topic", "share"))
    assert_same_rows(shares, [row for row in expected if row[0] in nonzero_share_ids])

    deliveries_by_id = {row["delivery_id"]: row for row in FEED}
    mixtures = result_df.collect()
    rates = [
        brute_force.word_rate([deliveries_by_id[row.delivery_id]], row.topic_words)
        for row in mixtures
    ]
    assert statistics.correlation(rates, [row.share for row in mixtures]) > 0.4


def test_online_topics_adapt_to_feed_and_process_deliveries_exactly_once(
    spark, tmp_path, deliver, monkeypatch
):
    settings = TopicSettings(topics=6, iterations=15, optimizer="online")
    model = CorpusTopics.fit(
        to_dataframe(spark, make_synthetic_speeches(200)), settings=settings
    ).model
    farm_deliveries = [
        make_delivery(n, n, make_speech(n, text="farm0 farm1 farm2 " + "farm7 " * 20))
        for n in range(60)
    ]

    def run_job(work_dir):
        feed = read_feed(spark, str(tmp_path / "speech_feed.parquet"))
        return topic_learning.learn_topics(feed, model, str(tmp_path / work_dir))

    deliver(farm_deliveries[:40])
    run_job("steady")
    stop_after_next_write(monkeypatch, partial(run_job, "stopped"), "replace")
    deliver(
        farm_deliveries[20:]
        + [
            make_delivery(60, 0, make_speech(60, text="")),
            make_delivery(61, 0, make_speech(61), withdrawn=True),
        ]
    )
    topics_df = run_job("steady")
    assert_same_rows(rows(run_job("stopped")), rows(topics_df))

    assert {row.deliveries for row in topics_df.collect()} == {61}
    farm_term = max(
        topics_df.filter("term = 'farm7'").collect(), key=lambda row: row.initial_weight
    )
    assert farm_term.rank == 1 and farm_term.weight > 2 * farm_term.initial_weight
    tax_term = max(
        topics_df.filter("term LIKE 'tax%'").collect(),
        key=lambda row: row.initial_weight,
    )
    assert tax_term.weight == approx(tax_term.initial_weight, rel=0.05)
