"""Term and phrase counts for documents, which are rows with an array column ``terms``.

Per-document values are computed within the row, so only partial aggregates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.functions import text


def term_frequencies(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per document and distinct ``term`` in it, with its count ``tf``. Requires no shuffle."""
    words = F.col("_words")
    ends = F.col("_ends")
    end = F.col("_end")
    run_ends = F.filter(
        text.phrase_starts(words, 1),
        lambda i: ~words[i].eqNullSafe(F.get(words, i + 1)),
    )
    previous_end = F.coalesce(F.get(ends, F.col("_run") - 1), F.lit(-1))
    return (
        documents.select(*keys, F.sort_array("terms").alias("_words"))
        .withColumn("_ends", run_ends)
        .select("*", F.posexplode_outer(ends).alias("_run", "_end"))
        .filter(end.isNotNull())
        .select(
            *keys,
            words[end].alias("term"),
            (end - previous_end).cast("long").alias("tf")
        )
    )


def term_statistics(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute total ``occurrences`` and document frequency ``df`` per group and ``term``."""
    is_first = ~F.col("term").eqNullSafe(F.get("_words", F.col("_position") - 1))
    return (
        documents.select(*keys, F.sort_array("terms").alias("_words"))
        .select("*", F.posexplode_outer("_words").alias("_position", "term"))
        .filter(F.col("term").isNotNull())
        .select(*keys, "term", is_first.cast("long").alias("_first"))
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("occurrences"), F.sum("_first").alias("df"))
    )


def term_occurrences(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per occurrence of a ``term``, with its ``position`` in the document.

    The outer explode is deliberate: for a regular explode Spark infers a filter on the array's size,
    which tokenises every text two more times.
    """
    exploded_df = documents.select(
        *keys, F.posexplode_outer("terms").alias("position", "term")
    )
    return exploded_df.filter(F.col("term").isNotNull())


def phrase_occurrences(
    documents: DataFrame, keys: Sequence[str] = (), length: int = text.PHRASE_LENGTH
) -> DataFrame:
    """Return one row per occurrence of a ``phrase`` (an n-gram of ``length`` terms), including overlapping ones."""
    words = F.col("terms")
    starts = documents.select(
        *keys, words, F.explode(text.phrase_starts(words, length)).alias("_start")
    )
    return starts.select(
        *keys, text.phrase_at(words, F.col("_start"), length).alias("phrase")
    )


def phrase_counts(
    documents: DataFrame, keys: Sequence[str], length: int = text.PHRASE_LENGTH
) -> DataFrame:
    """Count occurrences per group and ``phrase`` as ``uses``."""
    return (
        phrase_occurrences(documents, keys, length)
        .groupBy(*keys, "phrase")
        .agg(F.count("*").alias("uses"))
    )
