"""Ready-to-run jobs that apply each operator, with production settings, to a full table in a data directory.

Where a job's result can be expressed exactly, a ``<JOB>_SQL`` constant next to it holds the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.llm import warc
from rostrum.llm.decontamination import detect_contamination
from rostrum.llm.inputs import texts
from rostrum.llm.lz_fingerprint import as_hex, fingerprint_documents
from rostrum.llm.mixing import Mixture, mix_sources
from rostrum.llm.quality import QualityModel
from rostrum.llm.repeats import remove_repeats
from rostrum.llm.sharding import assign_shards
from rostrum.llm.simhash import near_duplicate_groups
from rostrum.llm.toxicity import ToxicityModel
from rostrum.llm.url_filter import apply_url_rules
from rostrum.workspace import new_folder_path, materialize_as_table

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SCORE_THRESHOLD = 0.3
# Each pair is (number of folds, index of the held-out fold).
TOXICITY_FOLD, QUALITY_FOLD = (4, 2), (5, 0)

URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
) AS rules (verdict, host, path)
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 400-byte substrings and return per-document statistics.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, including those too short to remove.
    """
    return remove_repeats(
        read(spark, data_dir, "documents"), length=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in 8 KB segments, then read them back and return the record metadata."""
    path = new_folder_path(spark, "archives", work_dir)
    warc.write_archives(
        read(spark, data_dir, "pages"), path, segment_bytes=8192, min_revisit_bytes=0
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    captures = warc.read_captures(spark, path, payloads=False)
    return warc.resolve_revisits(captures, ["page_id", *payload_columns]).select(
        F.col("page_id").cast("long"),
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").cast("long").alias("refers_to"),
        "fault",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def shard_manifest(documents: DataFrame) -> DataFrame:
    """Assign documents to 40 size-balanced shards. Identical texts share a shard; null text is treated as empty."""
    text = F.col("text").cast("binary")
    entries = texts(documents, "doc_id", "text").select(
        F.col("id").alias("doc_id"),
        (F.length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("content"),
    )
    sharded = assign_shards(
        materialize_as_table(entries, "entries"),
        40,
        F.col("size"),
        F.col("content"),
        F.col("doc_id"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards, minimizing the maximum shard size and keeping identical texts together."""
    return shard_manifest(read(spark, data_dir, "documents"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document's Lempel-Ziv phrases."""
    signatures = fingerprint_documents(read(spark, data_dir, "documents"))
    return signatures.select("doc_id", as_hex(F.col("signature")).alias("fingerprint"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    extra_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a data directory, holding out a quarter of the labels."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(*TOXICITY_FOLD))
    return ToxicityModel.fit(read(spark, data_dir, "documents"), labels, "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and count its toxic passages."""
    scores = toxicity_model(spark, data_dir).score(read(spark, data_dir, "documents"))
    return _select_predictions(
        scores.withColumn("n_passages", F.size("passages")).drop("passages"),
        _is_held_out(*TOXICITY_FOLD),
    )


def training_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(documents, weights=(3, 1, 2), total_share=1.5, max_epochs=2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and report the number of words sampled from each document."""
    return training_mixture(read(spark, data_dir, "documents")).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a fifth of the labels held out, and score every document."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(*QUALITY_FOLD)
    model = QualityModel.fit(
        documents, read(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    return _select_predictions(model.score(documents), held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. Unmatched pages are allowed."""
    return apply_url_rules(
        read(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL), default="allow"
    )


URL_VERDICTS_SQL = f"""
WITH rules AS ({URL_RULES_SQL}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
