"""Test the jobs on the shared tables and the pipeline stages on a synthetic corpus with injected defects."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rostrum.llm import jobs
from rostrum.llm.warc_format import digest
from rostrum.operators.reports import create_small_dataframe
from rostrum.workspace import materialize_as_table
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sample_dir}/pages.parquet')"
        )
        assert_same_rows(
            rows(jobs.url_verdicts(spark, sample_dir)),
            conn.sql(jobs.URL_VERDICTS_SQL).fetchall(),
        )


def test_archived_pages_report_payload_size_and_digest(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], len(html := page["html"].encode()), digest(html), "response")
        for page in pages
    ]
    assert_same_rows(
        [row[:4] for row in rows(jobs.archived_pages(spark, sample_dir))], expected
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write input tables with injected defects and return their directory.

    IDs below 200 are clean, except for multiples of 8, which are toxic. Higher IDs cover exact and
    near duplicates, benchmark contamination, and null or empty text.
    """
    rng = random.Random(21)
    data_dir = tmp_path_factory.mktemp("planted")
    question = random_text(rng, 30, vocabulary=10**9)
    texts = [
        random_text(rng, 80) + " snarg blurgle zounk" * (n % 8 == 0) for n in range(199)
    ] + [random_text(rng, 30_000)]
    texts += [
        texts[1],
        texts[199] + " again",
        f"{random_text(rng, 40)} {question}",
        None,
        "",
    ]
    corpus = [
        (n, text, None, [None, "a", "b"][n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    tables = {
        "documents": documents(
            spark, [*corpus, corpus[2], (None, "no id", "en", "a", 5)], DOCUMENTS_SCHEMA
        ),
        "labels": create_small_dataframe(
            spark, [(n, int(n % 8 == 0)) for n in range(160)], "doc_id long, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(0, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, planted_dir):
    stage_dfs = [jobs.read(spark, planted_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_as_table(stage(spark, stage_dfs[-1], planted_dir), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(rows(df.select("doc_id"))) for df in stage_dfs
    )

    clean_ids = [(n,) for n in range(200) if n % 8]
    assert non_toxic == Counter(
        [*clean_ids, (2,), (200,), (201,), (202,), (203,), (204,)]
    )
    assert deduplicated == Counter([*clean_ids, (202,), (203,)])
    assert decontaminated == Counter([*clean_ids, (203,)])
    assert (
        set(mixed) <= set(clean_ids) and max(mixed.values()) == 2 and sharded == mixed
    )

    before_mix, after_mix = (
        rows(df.select("text", "n_chars").dropna()) for df in stage_dfs[3:5]
    )
    words_before, words_after = (
        sum(len(text.split()) for text, _ in texts) for texts in (before_mix, after_mix)
    )
    assert abs(words_after - 1.5 * words_before) < 2 and all(
        len(text) == n_chars for text, n_chars in after_mix
    )
    manifest = rows(stage_dfs[5].select("size", "text_crc32", "shard"))
    assert Counter(row[:2] for row in manifest) == Counter(
        (len(t) + 16, zlib.crc32(t.encode())) for t, _ in after_mix
    )
    assert {shard for *_, shard in manifest} == set(range(40))


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group_above_broadcast_threshold(
    spark, planted_dir
):
    rng = random.Random(22)
    texts = [random_text(rng, 40) for _ in range(4)]
    corpus = [(n, texts[n % 3]) for n in range(300)] + [
        (0, texts[0]),
        (7, texts[1]),
        *[(300, texts[3])] * 3,
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, corpus), planted_dir
    )
    assert sorted(rows(deduplicated_df.select("doc_id", "text"))) == list(
        zip([0, 1, 2, 300], texts)
    )


def test_pipeline_handles_empty_corpus(spark, planted_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        jobs.read(spark, planted_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
