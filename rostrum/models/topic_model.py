"""Latent Dirichlet allocation over weighted documents."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.arrays import array_literal
from rostrum.functions.vectors import ml_indices, ml_values
from rostrum.models import topic_inference as inference
from rostrum.models.topic_fitting import Topics, fit_em, fit_online
from rostrum.models.vectorizer import Vectorizer
from rostrum.operators.reports import create_small_dataframe
from rostrum.sources.files import glob_paths
from rostrum.workspace import materialize

_MIN_ENTRIES_PER_PARTITION = 20_000
_MAX_ENTRIES_PER_PARTITION = 2_000_000

_OPTIMIZERS = {"em": fit_em, "online": fit_online}
_SAVED_TOPICS = (
    "topic int, weights array<double>, document_prior double, term_prior double"
)


@dataclass(frozen=True)
class TopicSettings:
    """Settings for fitting and describing topics.

    ``optimizer`` is ``em`` or the variational ``online``, which costs more per iteration and gives more concentrated
    mixtures. Both use the full corpus in every iteration, and neither shuffles documents while iterating.
    """

    topics: int = 10
    iterations: int = 50
    optimizer: str = "em"
    seed: int = 0
    words: int = 10


DEFAULT_TOPICS = TopicSettings()
ONLINE_TOPICS = TopicSettings(optimizer="online", iterations=20)


def weighted_rows(
    documents: DataFrame, vectorizer: Vectorizer, keep: Sequence[str] = ()
) -> DataFrame:
    """Vectorize ``terms``, returning the ``keep`` columns, sparse ``weights`` and a hash of the row id as ``place``.

    The vectors cover only terms with non-zero IDF.
    """
    id_col = (
        "speech_id"
        if "speech_id" in documents.columns
        else F.monotonically_increasing_id()
    )
    return vectorizer.weighty.transform(documents).select(
        *keep, "weights", F.xxhash64(id_col).alias("place")
    )


def corpus_totals() -> list[Column]:
    """Return aggregates over weighted rows: the counts of ``documents`` and ``entries``, and the total ``weight``."""
    values = ml_values("weights")
    weight = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return [
        F.count("*").alias("documents"),
        F.sum(F.size(values)).alias("entries"),
        F.sum(weight).alias("weight"),
    ]


@dataclass(frozen=True)
class WeightedCorpus:
    """Materialized :func:`weighted_rows` with their :func:`corpus_totals`.

    If the rows use a larger vocabulary, ``term_ids`` maps their vector indices to the vectorizer's term ids.
    """

    vectorizer: Vectorizer
    rows: DataFrame
    documents: int
    entries: int
    weight: float
    term_ids: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, documents: DataFrame, vectorizer: Vectorizer, keep: Sequence[str] = ()
    ) -> "WeightedCorpus":
        """Build a corpus from rows with ``terms``, retaining the ``keep`` columns."""
        weighted_df = materialize(weighted_rows(documents, vectorizer, keep))
        return cls(
            vectorizer,
            weighted_df,
            *(total or 0 for total in weighted_df.agg(*corpus_totals()).first()),
        )

    def narrowed(self, used_indices: Sequence[int]) -> "WeightedCorpus":
        """Restrict the vocabulary to ``used_indices``, which must list every vector index in use in ascending order."""
        nonzero_ids = np.flatnonzero(self.vectorizer.idf)
        term_ids = tuple(
            np.searchsorted(used_indices, np.arange(len(nonzero_ids))).tolist()
        )
        retained_ids = np.delete(
            np.arange(len(self.vectorizer.terms)), np.delete(nonzero_ids, used_indices)
        )
        return replace(
            self, vectorizer=self.vectorizer.restricted(retained_ids), term_ids=term_ids
        )


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model with the vocabulary and weights used to train it."""

    vectorizer: Vectorizer
    topics: Topics

    @classmethod
    def fit(
        cls,
        corpus: WeightedCorpus,
        settings: TopicSettings = DEFAULT_TOPICS,
        core_fraction: float = 1.0,
    ) -> "TopicModel":
        """Fit a model to a corpus, using ``core_fraction`` of the cluster's cores.

        Every vocabulary term must occur in the corpus, or the likelihood is undefined.
        """
        if not corpus.entries:
            raise ValueError(
                "Topics need at least one document with a positive weight."
            )
        if (optimize := _OPTIMIZERS.get(settings.optimizer.lower())) is None:
            raise ValueError(
                f"The optimizer must be one of {sorted(_OPTIMIZERS)}, not {settings.optimizer!r}."
            )
        if settings.topics < 2:
            raise ValueError("A model needs at least two topics.")
        documents = _select_sparse_entries(
            _repartition_by_id(corpus, core_fraction), corpus.term_ids
        )
        shape = len(corpus.vectorizer.weighty.terms), settings.topics
        return cls(
            corpus.vectorizer,
            optimize(documents, shape, settings.iterations, settings.seed),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark, (weights, priors, term_prior) = SparkSession.active(), self.topics
        rows = [
            (topic, weights[:, topic].tolist(), prior, term_prior)
            for topic, prior in enumerate(priors.tolist())
        ]
        self.vectorizer.table(spark).coalesce(1).write.parquet(f"{path}/vocabulary")
        create_small_dataframe(spark, rows, _SAVED_TOPICS).coalesce(1).write.parquet(
            f"{path}/topics"
        )

    @classmethod
    def load(cls, path: str) -> "TopicModel":
        """Load a saved model. Topics saved in MLlib's format are also supported."""
        spark = SparkSession.active()
        vectorizer = Vectorizer.from_table(spark.read.parquet(f"{path}/vocabulary"))
        if glob_paths(spark, f"{path}/topics/metadata"):
            mllib_row = spark.read.parquet(f"{path}/topics/data").first()
            weights = mllib_row.topicsMatrix.toArray()
            priors = mllib_row.docConcentration.toArray()
            return cls(
                vectorizer, Topics(weights, priors, mllib_row.topicConcentration)
            )
        _, weights, priors, term_priors = zip(
            *sorted(spark.read.parquet(f"{path}/topics").collect()), strict=True
        )
        return cls(
            vectorizer,
            Topics(np.column_stack(weights), np.array(priors), term_priors[0]),
        )

    def terms(self) -> list[str]:
        """Return the terms with non-zero IDF, in the row order of :meth:`term_topic_weights`."""
        return list(self.vectorizer.weighty.terms)

    def term_topic_weights(self) -> np.ndarray:
        """Return a copy of the fitted term-topic weight matrix."""
        return self.topics.weights.copy()

    def top_terms(self, words: int) -> list[Row]:
        """Return each topic's top terms as rows of ``topic``, ``rank``, ``term`` and ``weight`` (its probability).

        Terms that occur in every document have zero IDF. They rank last, with probability 0.
        """
        zero_idf_terms = [
            term
            for term, idf in zip(
                self.vectorizer.terms, self.vectorizer.idf, strict=True
            )
            if not idf
        ]
        weights = np.pad(self.term_topic_weights(), [(0, len(zero_idf_terms)), (0, 0)])
        return rank_topic_terms(weights, self.terms() + zero_idf_terms, words)

    def topic_words(self, words: int) -> Column:
        """Map the ``topic`` column to its top terms, space-separated in descending order of weight."""
        by_topic = groupby(self.top_terms(words), key=lambda row: row.topic)
        return F.lit([" ".join(row.term for row in rows) for _, rows in by_topic])[
            F.col("topic")
        ]

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Vectorize the ``terms`` of new documents, adding ``weights``."""
        return self.vectorizer.weighty.transform(documents)

    def bounds(self, corpus: WeightedCorpus) -> tuple[float, float]:
        """Return a corpus's variational lower bound on log-likelihood and upper bound on log-perplexity."""
        weights, _, term_prior = self.topics
        kl_penalty = inference.dirichlet_kl_divergence(
            weights.T, np.full(len(weights), term_prior)
        )
        log_likelihood = self.held_out_bounds(corpus)[0] - kl_penalty
        return log_likelihood, -log_likelihood / corpus.weight

    def held_out_bounds(self, corpus: WeightedCorpus) -> tuple[float, float]:
        """Compute :meth:`bounds` for held-out documents, with the topics held fixed.

        Omits the topics' KL penalty, the only term of the full bound that does not depend on the documents.
        On a small held-out set that penalty would always favour the model with the fewest topics.
        """
        topics = self.topics.likelihoods()
        prior = self.topics.document_prior

        def compute_partition_bound(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block
                for batch in batches
                for block in inference.blocks(*batch.columns, len(prior))
            )
            yield pa.record_batch(
                {
                    "bound": [
                        math.fsum(
                            inference.documents_bound(b, topics, prior) for b in blocks
                        )
                    ]
                }
            )

        documents = _select_sparse_entries(corpus.rows, corpus.term_ids)
        log_likelihood = (
            documents.mapInArrow(compute_partition_bound, "bound double")
            .agg(F.sum("bound"))
            .first()[0]
            or 0.0
        )
        return log_likelihood, -log_likelihood / corpus.weight

    def mixtures(self, weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per document and ``topic`` with its ``share``. All shares are 0 for a zero-weight document."""
        topics = self.topics.likelihoods()
        prior = self.topics.document_prior

        @F.arrow_udf("array<double>")
        def infer_mixture(ids: pa.Array, values: pa.Array) -> pa.Array:
            shares = np.zeros((len(ids), len(prior)))
            for block in inference.blocks(ids, values, len(prior)):
                posteriors = inference.posteriors(block, topics, prior)
                shares[block[0]] = posteriors / posteriors.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(0, shares.size + 1, len(prior)), shares.ravel()
            )

        shares = F.posexplode_outer(
            infer_mixture(ml_indices("weights"), ml_values("weights"))
        ).alias("topic", "share")
        return weighted_df.select(*keys, shares)


def rank_topic_terms(
    term_topic_weights: np.ndarray, terms: Sequence[str], words: int
) -> list[Row]:
    """Rank each topic's top ``words`` terms by weight, breaking ties in favour of the more frequent term."""
    probabilities = term_topic_weights / term_topic_weights.sum(axis=0)
    return [
        Row(topic=topic, rank=rank, term=terms[index], weight=float(term_probs[index]))
        for topic, term_probs in enumerate(probabilities.T)
        for rank, index in enumerate(
            np.argsort(-term_probs, kind="stable")[:words], start=1
        )
    ]


def _select_sparse_entries(
    weighted_df: DataFrame, term_ids: Sequence[int]
) -> DataFrame:
    ids = ml_indices("weights")
    if term_ids:
        ids = F.transform(
            ids, lambda index: F.get(array_literal(term_ids, "int"), index)
        )
    return weighted_df.select(ids.alias("ids"), ml_values("weights").alias("values"))


def _repartition_by_id(corpus: WeightedCorpus, core_fraction: float) -> DataFrame:
    """Repartition and sort documents by id hash. This is the only shuffle that fitting itself adds.

    It makes seeded fits independent of the input layout and lets a lost partition be recomputed exactly.
    Each partition holds a copy of the model, so use at most one per core until they reach their size limit.
    """
    cores = core_fraction * corpus.rows.sparkSession.sparkContext.defaultParallelism
    lower, upper = (
        corpus.entries / size
        for size in (_MAX_ENTRIES_PER_PARTITION, _MIN_ENTRIES_PER_PARTITION)
    )
    n_partitions = math.ceil(max(lower, min(cores, upper)))
    return (
        corpus.rows.repartition(n_partitions, "place")
        .sortWithinPartitions("place")
        .select("weights")
    )
