"""Row-wise conversion of document terms to sparse count and TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.vectors import ml_indices, ml_values
from rostrum.operators.reports import create_small_dataframe
from rostrum.operators.vocabulary import (
    DEFAULT_LIMITS,
    SENTINEL_TERM,
    VocabularyLimits,
    fit_vocabulary,
)


@dataclass(frozen=True)
class Vectorizer:
    """A vocabulary in id order, with each term's inverse document frequency."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(
        cls, documents: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
    ) -> "Vectorizer":
        """Fit on rows with ``terms``. Unlike MLlib's fit, this orders tied terms deterministically."""
        return cls.from_table(fit_vocabulary(documents, limits))

    @classmethod
    def from_table(cls, vocabulary: DataFrame) -> "Vectorizer":
        """Build a vectorizer by collecting a single vocabulary, whose size is bounded by its limits."""
        rows = sorted(vocabulary.select("term_id", "term", "idf").collect())
        return cls(tuple(row.term for row in rows), tuple(row.idf for row in rows))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``term_id``, ``term`` and ``idf``."""
        return create_small_dataframe(
            spark,
            zip(count(), self.terms, self.idf),
            "term_id int, term string, idf double",
        )

    def restricted(self, term_ids: Sequence[int]) -> "Vectorizer":
        """Return a vectorizer with only the given terms, reindexed and with their IDF unchanged."""
        return Vectorizer(
            tuple(self.terms[i] for i in term_ids), tuple(self.idf[i] for i in term_ids)
        )

    @cached_property
    def weighty(self) -> "Vectorizer":
        """This vectorizer restricted to terms with non-zero IDF."""
        return self.restricted([term_id for term_id, idf in enumerate(self.idf) if idf])

    def unweighted(self) -> "Vectorizer":
        """Return a vectorizer with the same vocabulary that uses raw counts as weights."""
        return Vectorizer(self.terms, (1.0,) * len(self.terms))

    @cached_property
    def pipeline(self) -> PipelineModel:
        """The MLlib pipeline that converts ``terms`` to the sparse vectors ``counts`` and ``weights``.

        MLlib does not support zero-length vectors, so an empty vocabulary gets a sentinel term that never occurs.
        """
        idf_vector = Vectors.dense(self.idf or [0.0])
        idf_stage = ElementwiseProduct(
            scalingVec=idf_vector, inputCol="counts", outputCol="weights"
        )
        count_stage = CountVectorizerModel.from_vocabulary(
            list(self.terms or [SENTINEL_TERM]), "terms", "counts"
        )
        return PipelineModel([count_stage, idf_stage])

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``counts`` and ``weights`` to a batch or streaming DataFrame with non-null ``terms``."""
        return self.pipeline.transform(documents)


def vector_entries(vectorized_df: DataFrame, keys: list[str]) -> DataFrame:
    """Explode vectors to one row per document and vocabulary term in it, with ``term_id``, ``tf`` and ``weight``."""
    arrays_df = vectorized_df.select(
        *keys,
        ml_indices("counts").alias("_ids"),
        ml_values("counts").alias("_counts"),
        ml_values("weights").alias("_weights"),
    )
    entry_index = F.col("_entry")
    tf = F.col("_counts")[entry_index].cast("long")
    weight = F.col("_weights")[entry_index]
    return (
        arrays_df.select("*", F.posexplode_outer("_ids").alias("_entry", "term_id"))
        .filter(entry_index.isNotNull())
        .select(*keys, "term_id", tf.alias("tf"), weight.alias("weight"))
    )
