"""Vocabulary selection and inverse document frequency (IDF) computation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions.numbers import idf
from rostrum.operators.counting import term_statistics
from rostrum.operators.ranking import top_k

# Real terms are never empty. Appending this sentinel to every document lets a single pass count both terms and
# documents, including documents with no terms.
SENTINEL_TERM = ""


@dataclass(frozen=True)
class VocabularyLimits:
    """Limit the vocabulary to the ``size`` most frequent terms that appear in at least ``min_df`` documents."""

    size: int = 5000
    min_df: int = 3


DEFAULT_LIMITS = VocabularyLimits()


def with_sentinel(documents: DataFrame) -> DataFrame:
    """Append the sentinel to the ``terms`` of every document."""
    sentinel = F.array(F.lit(SENTINEL_TERM))
    return documents.withColumn(
        "terms", F.coalesce(F.concat("terms", sentinel), sentinel)
    )


def select_vocabulary(
    statistics: DataFrame,
    limits: VocabularyLimits = DEFAULT_LIMITS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Select one vocabulary per ``scope`` from term statistics that include the sentinel.

    Returns ``term``, ``term_id``, ``occurrences``, ``df`` and ``idf``. Ids are assigned from 0 by descending
    frequency, with ties broken by term, so the result does not depend on how the input was partitioned.
    """
    is_sentinel = F.col("term") == SENTINEL_TERM
    eligible = statistics.filter(is_sentinel | (F.col("df") >= limits.min_df))
    ranked = top_k(
        eligible,
        scope,
        [is_sentinel.desc(), F.desc("occurrences"), "term"],
        limits.size + 1,
    )
    return (
        ranked.withColumn("_documents", F.max("df").over(Window.partitionBy(*scope)))
        .filter(~is_sentinel)
        .select(
            *scope,
            "term",
            (F.col("rank") - 2).alias("term_id"),
            "occurrences",
            "df",
            idf(F.col("_documents"), F.col("df")).alias("idf"),
        )
    )


def fit_vocabulary(
    documents: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit a vocabulary in a single pass over a corpus with one document per row."""
    return select_vocabulary(term_statistics(with_sentinel(documents)), limits)
