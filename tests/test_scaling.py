"""Tests that per-task memory and shuffling do not grow with corpus size or iteration count."""

import pickle
import re
import threading
import tracemalloc
import uuid
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pytest import approx

from rostrum.analyses import keywords
from rostrum.analyses.terms import text_documents
from rostrum.cli import JOBS
from rostrum.models import topic_fitting, topic_inference, topic_model
from rostrum.models.topic_model import (
    ONLINE_TOPICS,
    TopicModel,
    TopicSettings,
    WeightedCorpus,
)
from rostrum.models.vectorizer import Vectorizer
from rostrum.operators import near_pairs
from rostrum.operators import profiles as pooling
from rostrum.operators.profiles import Profiles
from rostrum.operators.tiles import Tile
from rostrum.session import changed_settings
from rostrum.streaming import topic_learning
from tests import brute_force
from tests.comparing import assert_same_rows, rows
from tests.parliament import to_dataframe, make_synthetic_speeches
from tests.test_plans import get_final_plan

SPEECHES = make_synthetic_speeches(200)


@pytest.fixture(scope="module")
def corpus(spark):
    documents = text_documents(to_dataframe(spark, SPEECHES))
    return WeightedCorpus.of(documents, Vectorizer.fit(documents), ["speech_id"])


@contextmanager
def stages_after_shuffles(spark):
    """Record the number of stages beyond the first for each Spark job run inside the block."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_counts = []
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_counts += [
        len(tracker.getJobInfo(job_id).stageIds) - 1
        for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]


def test_em_shuffles_once_regardless_of_iteration_count(spark, corpus):
    with stages_after_shuffles(spark) as stage_counts:
        TopicModel.fit(corpus, TopicSettings(topics=4, iterations=6))
    assert max(stage_counts) == 1


def test_em_topics_bounds_and_mixtures_match_mllib(corpus, monkeypatch, tmp_path):
    monkeypatch.setattr(topic_model, "_MAX_ENTRIES_PER_PARTITION", 700)
    model = TopicModel.fit(corpus, TopicSettings(topics=4, iterations=8, seed=3))
    features_df = topic_model._repartition_by_id(corpus, 1.0)
    lda = (
        LDA(k=4, maxIter=8, optimizer="em", seed=3)
        .fit(features_df.toDF("features"))
        .toLocal()
    )
    assert model.term_topic_weights() == approx(lda.topicsMatrix().toArray(), rel=1e-9)

    documents = corpus.rows.withColumnRenamed("weights", "features")
    assert model.bounds(corpus)[0] == approx(lda.logLikelihood(documents), rel=1e-6)
    expected_df = lda.transform(documents).select(
        "speech_id", F.posexplode(vector_to_array("topicDistribution"))
    )
    actual_df = model.mixtures(corpus.rows, ["speech_id"])
    assert np.array(sorted(rows(actual_df))) == approx(
        np.array(sorted(rows(expected_df))), abs=1e-4
    )

    corpus.vectorizer.table(documents.sparkSession).write.parquet(
        f"{tmp_path}/vocabulary"
    )
    lda.save(f"{tmp_path}/topics")
    assert TopicModel.load(str(tmp_path)).bounds(corpus) == approx(model.bounds(corpus))


def test_online_iteration_processes_each_document_exactly_once(corpus):
    initial_weights, updated_weights = (
        TopicModel.fit(
            corpus, replace(ONLINE_TOPICS, iterations=n)
        ).term_topic_weights()
        for n in (0, 1)
    )
    learning_rate = 2**-0.51
    sufficient_stats = (
        updated_weights - (1 - learning_rate) * initial_weights
    ) / learning_rate - 1 / ONLINE_TOPICS.topics
    assert sufficient_stats.sum(axis=1) == approx(
        sum(row.weights.toArray() for row in corpus.rows.collect())
    )


def test_online_fit_initialization_matches_mllib(corpus):
    lda = LDA(k=4, maxIter=0, optimizer="online", seed=3, featuresCol="weights").fit(
        corpus.rows
    )
    model = TopicModel.fit(
        corpus, replace(ONLINE_TOPICS, topics=4, iterations=0, seed=3)
    )
    assert np.array_equal(model.term_topic_weights(), lda.topicsMatrix().toArray())


def test_accelerated_posteriors_converge_in_under_half_the_updates(monkeypatch):
    rng = np.random.default_rng(0)
    prior = np.full(10, 0.1)
    divide = topic_inference.divide
    updates = []
    topics = rng.gamma(100, 0.01, (500, 10))
    terms = rng.integers(0, 500, (99, 32))
    weights = rng.gamma(4, 1, (99, 32))
    monkeypatch.setattr(
        topic_inference,
        "divide",
        lambda *args: updates.append(len(args[0])) or divide(*args),
    )
    update_totals = []
    for infer_posteriors in (
        topic_inference.posteriors,
        topic_inference.accelerated_posteriors,
    ):
        updates.clear()
        mixtures = infer_posteriors((np.arange(99), terms, weights), topics, prior)
        update_totals.append(sum(updates))
        next_mixtures = (
            divide(topics[terms], weights, topic_inference.exp_digamma(mixtures))[0]
            + prior
        )
        assert np.abs(next_mixtures - mixtures).mean() < 1e-3
        assert mixtures.sum(axis=1) == approx(weights.sum(axis=1) + 1, rel=1e-5)
    assert update_totals[1] < update_totals[0] / 2


def count_shuffle_partitions(shuffle_key, spark, data_dir, job_name, capsys):
    """Return the minimum partition count of a job's shuffles on a key, at full and half per-task text budget."""
    partition_counts = []
    for budget in (1200, 600):
        with changed_settings(spark, {"spark.rostrum.taskTextBytes": budget}):
            result_df = JOBS[job_name](spark, data_dir)
            capsys.readouterr()
            result_df.explain()
        matches = re.findall(
            rf"hashpartitioning\([^)]*\b{shuffle_key}#\w+, (\d+)\)",
            capsys.readouterr().out,
        )
        partition_counts.append(min(map(int, matches)))
    return partition_counts


def test_raw_keyword_sort_partitions_scale_with_text_size(spark, awkward_dir, capsys):
    baseline_count, half_budget_count = count_shuffle_partitions(
        "speech_id", spark, awkward_dir, "raw_speech_keywords_yake", capsys
    )
    assert baseline_count < half_budget_count


def test_cleaned_keyword_sort_partitions_scale_with_text_size(
    spark, awkward_dir, capsys
):
    baseline_count, half_budget_count = count_shuffle_partitions(
        "speech_id", spark, awkward_dir, "speech_keywords_yake", capsys
    )
    assert baseline_count < half_budget_count


@pytest.mark.parametrize(
    "name", ["slice_keywords_yake", "contrast_keywords_yake", "contrast_keywords"]
)
def test_slice_keyword_sort_partitions_scale_with_text_size(
    spark, awkward_dir, capsys, name
):
    baseline_count, half_budget_count = count_shuffle_partitions(
        "speech_id", spark, awkward_dir, name, capsys
    )
    assert baseline_count < half_budget_count


@pytest.mark.usefixtures("as_if_large")
def test_candidate_pairs_are_scored_without_joining_term_sets(spark, capsys):
    pairs_df = near_pairs.jaccard_pairs(
        Profiles.fit(text_documents(to_dataframe(spark, SPEECHES[:40])), ["speech_id"]),
        0.3,
    )
    weights, _ = brute_force.profiles(SPEECHES[:40], "speech_id")
    distances = [
        (*a, *b, brute_force.jaccard(weights[a], weights[b]))
        for a in weights
        for b in weights
        if a < b
    ]
    assert_same_rows(rows(pairs_df), [pair for pair in distances if pair[2] < 0.3])
    capsys.readouterr()
    pairs_df.explain("formatted")
    assert not re.search(
        r"Input .*(set_a.*(terms|bits)|(terms|bits).*set_a)", capsys.readouterr().out
    )


def test_tile_memory_overhead_is_bounded():
    weights = np.random.default_rng(0).random((1024, 500))
    ids = np.tile(np.arange(500, dtype=np.int32), (1024, 1))
    is_left = np.arange(1024) % 2 == 0
    profiles = {"key": -np.arange(1024), "_ids": list(ids), "_weights": list(weights)}
    table = pa.table(profiles | {"_left": is_left, "_right": ~is_left})
    Tile(table.slice(0, 2), ["key"])
    tracemalloc.start()
    tile = Tile(table, ["key"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes + tile.left.rows.nbytes + tile.right.rows.nbytes
        < 1.5 * weights.nbytes
    )
    assert np.allclose(tile.dots(), weights[is_left][::-1] @ weights[~is_left][::-1].T)


def make_sparse_vectors(lengths, terms=200):
    """Generate term IDs and TF-IDF weights for random documents with the given distinct term counts."""
    rng = np.random.default_rng(0)
    idf = rng.random(terms) + 1
    ids = [np.sort(rng.choice(terms, length, replace=False)) for length in lengths]
    values = [idf[term_ids] * rng.integers(1, 5, len(term_ids)) for term_ids in ids]
    return pa.array(ids, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))


def test_em_caches_under_five_bytes_per_entry_between_iterations(spark, monkeypatch):
    documents = spark.createDataFrame(
        pa.table(make_sparse_vectors([60] * 2000), ["ids", "values"])
    ).repartition(2)
    original_cached = topic_fitting._cached
    cache_sizes = []

    def record_size_and_cache(rdd, caches):
        cache_sizes.append(len(pickle.dumps(rdd.collect())))
        return original_cached(rdd, caches)

    monkeypatch.setattr(topic_fitting, "_cached", record_size_and_cache)
    topic_fitting.fit_em(documents, (200, 10), 1, 0)
    assert max(cache_sizes) < 5 * 60 * 2000


@pytest.mark.parametrize("lengths", [[5, 0, 0], [5, 3, 0, 8, 9, 200, 1, 70] * 9])
def test_block_encoding_is_lossless(lengths):
    vectors = [column[1:] for column in make_sparse_vectors(lengths)]
    decoded_blocks = topic_inference.decode_blocks(
        topic_inference.coded_blocks(*vectors, 10)
    )
    np.testing.assert_equal(
        list(decoded_blocks), list(topic_inference.blocks(*vectors, 10))
    )


def check_single_partition_fit(fit_fn, spark):
    """Assert that adding an empty partition does not change the fit, and return the single-partition job count."""
    single_partition_df = spark.createDataFrame(
        pa.table(make_sparse_vectors([0, 9, 60] * 30), ["ids", "values"])
    ).coalesce(1)
    with stages_after_shuffles(spark) as single_partition_jobs:
        actual = fit_fn(single_partition_df, (200, 4), 6, 0)
    empty_df = spark.createDataFrame(
        spark.sparkContext.parallelize([], 1), single_partition_df.schema
    )
    with stages_after_shuffles(spark) as multi_partition_jobs:
        expected = fit_fn(single_partition_df.union(empty_df), (200, 4), 6, 0)
    assert len(multi_partition_jobs) >= 6
    assert actual.weights == approx(expected.weights, rel=1e-12)
    assert actual.document_prior == approx(expected.document_prior, rel=1e-12)
    return len(single_partition_jobs)


def test_em_fits_small_corpus_in_one_job(spark):
    assert check_single_partition_fit(topic_fitting.fit_em, spark) == 1


def test_multi_partition_em_shuffles_once_and_unpersists_rdds(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(topic_model, "_MAX_ENTRIES_PER_PARTITION", 700)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with stages_after_shuffles(spark) as stage_counts:
        TopicModel.fit(corpus, TopicSettings(topics=4, iterations=6))
    assert len(stage_counts) > 6 and max(stage_counts) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_fit_on_restricted_vocabulary_does_not_rewrite_vectors(spark, corpus, capsys):
    documents = text_documents(
        to_dataframe(
            spark, [row for row in SPEECHES if row["political_party"] == "blue"][:5]
        )
    )
    full_vocab_corpus = WeightedCorpus.of(documents, corpus.vectorizer)
    used_indices = sorted(
        {
            int(index)
            for row in full_vocab_corpus.rows.collect()
            for index in row.weights.indices
        }
    )
    assert used_indices != list(range(len(used_indices)))
    narrowed_corpus = full_vocab_corpus.narrowed(used_indices)
    reference_corpus = WeightedCorpus.of(
        documents, corpus.vectorizer.weighty.restricted(used_indices)
    )
    actual, expected = (
        TopicModel.fit(dataset, TopicSettings(topics=2, iterations=3))
        for dataset in (narrowed_corpus, reference_corpus)
    )
    assert actual.top_terms(5) == expected.top_terms(5)
    assert actual.bounds(narrowed_corpus) == approx(
        expected.bounds(reference_corpus), rel=1e-12
    )
    assert "json" not in get_final_plan(narrowed_corpus.rows, capsys).lower()


def test_online_fit_caches_under_three_bytes_per_entry(spark, monkeypatch):
    documents = spark.createDataFrame(
        pa.table(make_sparse_vectors([60] * 2000), ["ids", "values"])
    ).repartition(2)
    cached_partitions = []
    monkeypatch.setattr(
        topic_fitting,
        "_cached",
        lambda rdd, _: cached_partitions.extend(rdd.collect()) or rdd,
    )
    topic_fitting.fit_online(documents, (200, 10), 1, 0)
    assert (
        len(cached_partitions) == 2
        and len(pickle.dumps(cached_partitions)) < 3 * 60 * 2000
    )


def test_micro_batch_topic_weights_are_computed_in_blocks(spark, corpus, monkeypatch):
    weights = np.random.default_rng(0).gamma(1, 9, (200, 10))
    dataframe_cls = type(corpus.rows)
    map_functions = []
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda *args: map_functions.append(args[1]) or map_in_arrow(*args),
    )
    topics = (weights + 0.1) / (weights + 0.1).sum(axis=0)
    expected = np.zeros_like(weights)
    for (vector,) in corpus.rows.select("weights").collect():
        mixture = np.ones(10)
        for _ in range(20):
            soft_counts = topics[vector.indices] * mixture
            soft_counts *= (vector.values / soft_counts.sum(axis=1))[:, None]
            mixture = soft_counts.sum(axis=0) + 5
        expected[vector.indices] += soft_counts
    assert topic_learning._compute_expected_topic_weights(
        corpus.rows, weights
    ) == approx(expected, rel=1e-9)

    batch = pa.record_batch(list(make_sparse_vectors([128] * 6000)), ["ids", "values"])
    tracemalloc.start()
    list(map_functions[0]([batch]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 32 * 1024 * 1024


def test_online_fit_on_small_corpus_runs_all_iterations_in_one_job(spark):
    with stages_after_shuffles(spark) as init_jobs:
        topic_fitting._init_online_weights(spark, (200, 4), 0)
    assert (
        check_single_partition_fit(topic_fitting.fit_online, spark)
        == len(init_jobs) + 1
    )


def count_stored_partitions(module, run_fn, spark, monkeypatch):
    """Return the partition count of a module's first materialized DataFrame, at full and half per-task text budget."""
    materialize = module.materialize
    materialized_dfs = []
    partition_counts = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    for budget in (80, 40):
        materialized_dfs.clear()
        conf_overrides = {
            "spark.rostrum.taskTextBytes": budget,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with changed_settings(spark, conf_overrides):
            run_fn()
        partition_counts.append(materialized_dfs[0].rdd.getNumPartitions())
    return partition_counts


def test_profile_aggregation_partitions_scale_with_input_size(
    spark, awkward_speeches, monkeypatch
):
    documents = text_documents(awkward_speeches)
    original_conf = spark.conf.getAll
    baseline_count, half_budget_count = count_stored_partitions(
        pooling, lambda: Profiles.fit(documents, ["member_name"]), spark, monkeypatch
    )
    assert baseline_count < half_budget_count and spark.conf.getAll == original_conf


def test_keyword_score_aggregation_partitions_scale_with_text_size(
    spark, awkward_speeches, capsys
):
    partition_counts = []
    for budget in (80, 40):
        with changed_settings(spark, {"spark.rostrum.taskTextBytes": budget}):
            keywords.yake_keywords(keywords.slices(awkward_speeches)).explain()
        partition_counts += map(
            int,
            re.findall(
                r"hashpartitioning\([^)]*\bkeyword#\w+, (\d+)\)",
                capsys.readouterr().out,
            ),
        )
    baseline_count, half_budget_count = partition_counts
    assert baseline_count < half_budget_count


def test_slice_term_count_partitions_scale_with_input_size(
    spark, awkward_speeches, monkeypatch
):
    slices = keywords.slices(awkward_speeches)
    baseline_count, half_budget_count = count_stored_partitions(
        keywords, lambda: keywords.tfidf_keywords(slices), spark, monkeypatch
    )
    assert baseline_count < half_budget_count
