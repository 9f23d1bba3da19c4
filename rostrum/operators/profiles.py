"""TF-IDF profiles: all the speeches of a group, weighted as one document.

A group's text is never concatenated. Terms are counted map-side and shuffled by group and term, so prolific
speakers do not cause skew. Only the final vector, bounded by the vocabulary size, is collected into one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.vectors import collect_vector
from rostrum.operators.counting import term_occurrences
from rostrum.operators.documents import word_sized_tasks
from rostrum.operators.vocabulary import (
    DEFAULT_LIMITS,
    SENTINEL_TERM,
    VocabularyLimits,
    select_vocabulary,
    with_sentinel,
)
from rostrum.workspace import materialize


@dataclass(frozen=True)
class Profiles:
    """Per-profile term counts and the vocabulary fitted to them."""

    scope: tuple[str, ...]
    keys: tuple[str, ...]
    counts: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        keys: Sequence[str],
        limits: VocabularyLimits = DEFAULT_LIMITS,
        scope: Sequence[str] = (),
    ) -> "Profiles":
        """Group documents into profiles by ``scope`` and ``keys``, including null keys and profiles without text.

        A separate vocabulary is fitted for each scope. Vocabularies are broadcast, so the number of scopes must be
        small and fixed, such as the levels of a report.
        """
        occurrences = term_occurrences(with_sentinel(documents), [*scope, *keys])
        with word_sized_tasks(documents):
            counts = materialize(
                occurrences.groupBy(*scope, *keys, "term").agg(F.count("*").alias("tf"))
            )
        statistics = counts.groupBy(*scope, "term").agg(
            F.sum("tf").alias("occurrences"), F.count("*").alias("df")
        )
        return cls(
            tuple(scope),
            tuple(keys),
            counts,
            select_vocabulary(statistics, limits, scope),
        )

    def stored(self) -> "Profiles":
        """Return a copy with the vocabulary materialized, for callers that read it more than once."""
        return replace(self, vocabulary=materialize(self.vocabulary))

    def sizes(self) -> DataFrame:
        """Return one row per profile, with its number of ``speeches``."""
        sentinel_rows = self.counts.filter(F.col("term") == SENTINEL_TERM)
        return sentinel_rows.select(
            *self.scope, *self.keys, F.col("tf").alias("speeches")
        )

    def weights(self) -> DataFrame:
        """Return ``term``, ``term_id``, ``tf``, ``idf`` and ``weight`` for each vocabulary term in each profile."""
        return self._weighted("inner")

    def vectors(self, *aggregates: Column) -> DataFrame:
        """Return one row per profile, with its number of ``speeches`` and a ``vector`` of its positive weights.

        Additional ``aggregates`` are computed over the profile's rows of :meth:`weights` that have a positive
        weight, plus one sentinel row in which ``term_id``, ``idf`` and ``weight`` are null.
        """
        return (
            self._weighted("left")
            .filter((F.col("term") == SENTINEL_TERM) | (F.col("weight") > 0))
            .select(*self.keys, *self.scope, "term_id", "tf", "idf", "weight")
            # A profile's few rows are spread across partitions, so partial aggregation would only enlarge the shuffle.
            .repartition(*self.keys, *self.scope)
            .groupBy(*self.keys, *self.scope)
            .agg(
                F.max(F.when(F.col("term_id").isNull(), F.col("tf"))).alias("speeches"),
                collect_vector(F.col("term_id"), F.col("weight")).alias("vector"),
                *aggregates,
            )
        )

    def _weighted(self, how: str) -> DataFrame:
        vocabulary = F.broadcast(
            self.vocabulary.select(*self.scope, "term", "term_id", "idf")
        )
        joined = self.counts.join(vocabulary, [*self.scope, "term"], how)
        return joined.withColumn("weight", F.col("tf") * F.col("idf"))
