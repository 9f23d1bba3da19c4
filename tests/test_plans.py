"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from rostrum.analyses import corpus, keywords, lexicon, terms
from rostrum.cli import JOBS
from rostrum.operators import near_pairs, yake
from rostrum.sources.tables import read_table
from rostrum.workspace import materialize_as_table
from tests.comparing import assert_matches_sql


def get_final_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_slice_keywords_use_single_scan_and_no_joins(awkward_speeches, capsys):
    plan = get_final_plan(
        keywords.yake_keywords(keywords.slices(awkward_speeches)), capsys
    )
    assert (
        plan.count("FileScan") == 1
        and plan.count("hashpartitioning(speech_id") == 1
        and "Join" not in plan
    )


def test_keywords_are_shuffled_before_exploding_into_slices(awkward_speeches, capsys):
    plan = get_final_plan(
        keywords.yake_keywords(keywords.slices(awkward_speeches)), capsys
    )
    after_shuffle, _ = re.split(r"Exchange hashpartitioning\([^)]*\bkeyword#", plan)
    assert re.search(r"Generate inline.*\[level#\d+, entity#\d+\]", after_shuffle)
    assert count_shuffles(plan) == 3


def test_null_filters_are_pushed_down(spark, awkward_dir, capsys):
    plan = get_final_plan(JOBS["clean_speeches"](spark, awkward_dir), capsys)
    assert (
        "PushedFilters: [IsNotNull(member_name), IsNotNull(speech_processed)]" in plan
    )


@pytest.mark.parametrize(
    "analysis", [terms.inverted_index, terms.count_vectors, keywords.sentence_tokens]
)
def test_per_speech_results_are_not_shuffled(awkward_speeches, capsys, analysis):
    plan = get_final_plan(analysis(awkward_speeches), capsys)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_yake_shuffles_once_and_sorts_three_times(awkward_speeches, capsys):
    plan = get_final_plan(yake.cleaned_text_keywords(awkward_speeches), capsys)
    assert (count_shuffles(plan), plan.count(" Sort [")) == (
        1,
        3,
    ) and "Python" not in plan


def test_small_lexicon_uses_broadcast_join(
    spark, awkward_speeches, awkward_dir, capsys
):
    plan = get_final_plan(
        lexicon.usage(
            awkward_speeches, read_table(spark, awkward_dir, "topic_lexicon")
        ),
        capsys,
    )
    assert "BuildRight" in plan and "SortMergeJoin" not in plan


def test_party_switch_drift_uses_no_python_udfs(spark, awkward_dir, capsys):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_final_plan(JOBS["party_switch_drift"](spark, awkward_dir), capsys),
    )


def test_lsh_bands_are_shuffled_without_term_sets(spark, capsys):
    sets = materialize_as_table(
        spark.range(9).selectExpr(
            "id AS set", "array(id % 2, id) AS bands", "array(id) AS terms"
        ),
        "sets",
    )
    plan = get_final_plan(
        near_pairs.band_candidates(sets, sets, "set_a < set_b"), capsys
    )
    assert count_shuffles(plan) > 0 and "terms" not in plan


@pytest.mark.parametrize("loader", ["ingest_speech_csv", "merge_speech_feed"])
def test_year_filter_prunes_partitions_of_loaded_table(
    spark, awkward_dir, tmp_path, capsys, loader
):
    JOBS[loader](spark, awkward_dir, str(tmp_path))
    filtered_df = corpus.slice_speeches(
        read_table(spark, str(tmp_path), "speeches"), year=2009
    )
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2009", get_final_plan(filtered_df, capsys)
    )


@pytest.mark.parametrize("name", ["number_and_halve_rows", "similar_member_groups"])
def test_results_survive_loss_of_executor_cache_and_shuffle_output(
    spark, awkward_dir, name
):
    result_df = JOBS[name](spark, awkward_dir)
    java_context = spark.sparkContext._jsc
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, name, awkward_dir)
