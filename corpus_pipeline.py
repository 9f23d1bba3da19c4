"""Pipeline that turns raw documents into training shards using the :mod:`rostrum.llm` operators.

Each stage takes a Spark session, the previous stage's output, and the data directory, which also contains the
labels and the benchmark. Every stage except the last preserves its input columns, regardless of their names.
Rows with a null ``doc_id`` are dropped, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.llm import jobs
from rostrum.llm.decontamination import detect_contamination
from rostrum.llm.simhash import near_duplicate_groups
from rostrum.operators.joins import broadcast_if_small
from rostrum.workspace import materialize_as_table


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against the rejected ids. Small id sets are broadcast to avoid shuffling the text."""
    rejected_ids = materialize_as_table(
        rejected.select("doc_id").distinct(), "rejected"
    )
    return docs.dropna(subset="doc_id").join(
        broadcast_if_small(rejected_ids),
        docs["doc_id"] == rejected_ids["doc_id"],
        "left_anti",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each ``doc_id`` flagged by the toxicity model. Null and empty texts are not flagged."""
    scores = jobs.toxicity_model(spark, sf_dir).score(docs)
    return _exclude_rejected(
        docs, scores.filter(F.col("score") >= jobs.SCORE_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    All texts without words form one group. Rows with the same id are also deduplicated, shuffling only those rows.
    """
    groups = near_duplicate_groups(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = groups.groupBy("doc_id").agg(is_first, F.count("*").alias("copies"))
    duplicates = materialize_as_table(
        id_stats.filter("NOT is_first OR copies > 1"), "duplicates"
    )
    repeated_ids = duplicates.filter("is_first").select("doc_id")
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids),
        docs["doc_id"] == repeated_ids["doc_id"],
        "left_semi",
    )
    return _exclude_rejected(docs, duplicates).union(
        repeated_docs.dropDuplicates(["doc_id"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each ``doc_id`` whose text contains a benchmark item. Null and empty texts never match."""
    return _exclude_rejected(
        docs,
        detect_contamination(docs, jobs.read(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, in full or in part, according to the training mixture.

    Both copies of a document keep the same id. Texts without words are dropped, and ``n_chars`` is recomputed.
    """
    mixed = jobs.training_mixture(docs).documents()
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a shard and a position within that shard."""
    return jobs.shard_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet and read by the next stage."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
