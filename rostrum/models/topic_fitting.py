"""Fit LDA topic models without shuffling documents.

Each iteration broadcasts the topics, computes each document's topic weights within its partition, and sums one
term-topic matrix per partition. Priors and update rules match the MLlib optimizers of the same names.
A single-partition corpus needs no aggregation, so its task runs all iterations in a single job.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.vectors import to_ml_vector
from rostrum.models import topic_inference as inference
from rostrum.models.topic_inference import EncodedBlocks

# EM pseudo-counts: per term and topic, and per document summed over all topics.
_TERM_SMOOTHING = 0.1
_DOCUMENT_SMOOTHING = 50.0

# The usual offset of 1024 suits thousands of iterations; a few dozen would leave bias from the random initialization.
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51

_CHECKPOINT_INTERVAL = 50
_SUMS_AT_ONCE = 32
_ENTRIES_AT_ONCE = 1 << 13


class Topics(NamedTuple):
    """The term-topic ``weights`` and the Dirichlet priors on the document-topic and topic-term distributions."""

    weights: np.ndarray
    document_prior: np.ndarray
    term_prior: float

    def likelihoods(self) -> np.ndarray:
        """Return the geometric mean of each term's probability in each topic."""
        return np.ascontiguousarray(
            np.exp(inference.dirichlet_expectation(self.weights.T)).T
        )


# Per-partition state: the blocks, each block's document-topic weights, and the partition's term-topic weights.
# The blocks are encoded because the whole state is transferred between the cache and Python three times per iteration.
_EMState = tuple[EncodedBlocks, list[np.ndarray], np.ndarray]


def fit_em(
    documents: DataFrame, shape: tuple[int, int], iterations: int, seed: int
) -> Topics:
    """Run smoothed EM (Asuncion et al., UAI 2009) on rows of ``ids`` and ``values``. ``shape`` is (terms, topics)."""
    states = _prepare_partitions(
        documents, partial(_init_em_state, shape=shape, seed=seed)
    )
    if states.getNumPartitions() == 1:
        (weights,) = states.map(
            partial(_em_within_partition, iterations=iterations)
        ).collect()
    else:
        weights = _em_across_partitions(states, iterations)
    return Topics(
        weights,
        np.full(shape[1], 1 + _DOCUMENT_SMOOTHING / shape[1]),
        1 + _TERM_SMOOTHING,
    )


def _em_within_partition(assignment: _EMState, iterations: int) -> np.ndarray:
    for _ in range(iterations):
        assignment = _update_em_state(assignment, _smooth_weights(assignment[2]))
    return assignment[2]


def _em_across_partitions(states: RDD, iterations: int) -> np.ndarray:
    with ExitStack() as caches:
        states = _cached(states, caches)
        weights = _sum_matrices(states.map(itemgetter(2)))
        for iteration in range(iterations):
            topics = states.context.broadcast(_smooth_weights(weights))
            prev_states, states = states, _cached(
                _map_with_topics(states, _update_em_state, topics), caches
            )
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                states.checkpoint()
            weights = _sum_matrices(states.map(itemgetter(2)))
            prev_states.unpersist()
            topics.unpersist()
    return weights


def _smooth_weights(weights: np.ndarray) -> np.ndarray:
    smoothed = weights + _TERM_SMOOTHING
    return smoothed / smoothed.sum(axis=0)


def _init_em_state(
    ids: pa.ListArray, values: pa.ListArray, shape: tuple[int, int], seed: int
) -> _EMState:
    num_topics = shape[1]
    doc_indices = ids.value_parent_indices().to_numpy()
    term_ids = ids.flatten().to_numpy()
    weights = values.flatten().to_numpy()
    term_topic = np.zeros(shape)
    doc_topic = np.zeros((len(ids), num_topics))
    draws = _uniform_draws(
        seed + TaskContext.get().partitionId(), _ENTRIES_AT_ONCE * num_topics
    )
    for start in range(0, len(term_ids), _ENTRIES_AT_ONCE):
        batch_slice = slice(start, start + _ENTRIES_AT_ONCE)
        topic_weights = next(draws).reshape(-1, num_topics)[: len(term_ids) - start]
        topic_weights *= (weights[batch_slice] / topic_weights.sum(axis=1))[:, None]
        for sums, indices in ((term_topic, term_ids), (doc_topic, doc_indices)):
            np.add.at(
                sums.ravel(),
                (
                    indices[batch_slice, None] * np.int64(num_topics)
                    + np.arange(num_topics)
                ).ravel(),
                topic_weights.ravel(),
            )
    blocks = inference.coded_blocks(ids, values, num_topics)
    return (
        blocks,
        [doc_topic[rows] for rows, _, _ in inference.decode_blocks(blocks)],
        term_topic,
    )


def _uniform_draws(seed: int, batch_size: int) -> Iterator[np.ndarray]:
    """Yield batches of doubles matching ``java.util.Random``, so that a seed produces the same topics as in MLlib."""
    multiplier = 0x5DEECE66D
    increment = 11
    mask = (1 << 48) - 1
    powers = np.cumprod(np.full(2 * batch_size, multiplier, np.uint64))
    offsets = increment * (np.cumsum(powers) - powers + 1)
    state = (seed ^ multiplier) & mask
    while True:
        states = (powers * state + offsets) & mask
        state = states[-1]
        yield ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2.0**53


def _update_em_state(assignment: _EMState, topics: np.ndarray) -> _EMState:
    blocks, prev_doc_topic, _ = assignment
    doc_topic, term_topic = [], np.zeros(topics.shape)
    for block, weights in zip(
        inference.decode_blocks(blocks), prev_doc_topic, strict=True
    ):
        smoothed = weights + _DOCUMENT_SMOOTHING / weights.shape[1]
        block_doc_topic, block_term_topic = inference.weight_by_term(
            block, topics, smoothed
        )
        doc_topic.append(block_doc_topic)
        term_topic += block_term_topic
    return blocks, doc_topic, term_topic


def fit_online(
    documents: DataFrame, shape: tuple[int, int], iterations: int, seed: int
) -> Topics:
    """Run online variational Bayes (Hoffman et al., NIPS 2010), using the full corpus as each batch."""
    parts = _prepare_partitions(
        documents, partial(inference.coded_blocks, topics=shape[1])
    )
    initial_model = Topics(
        _init_online_weights(documents.sparkSession, shape, seed),
        np.full(shape[1], 1 / shape[1]),
        1 / shape[1],
    )
    if parts.getNumPartitions() == 1:
        (fitted,) = parts.map(
            lambda blocks: tuple(
                _run_online_updates(
                    initial_model,
                    partial(_compute_sufficient_stats, blocks),
                    iterations,
                )
            )
        ).collect()
        return Topics(*fitted)
    with ExitStack() as caches:
        return _run_online_updates(
            initial_model,
            partial(_sum_sufficient_stats, _cached(parts, caches)),
            iterations,
        )


def _run_online_updates(
    model: Topics,
    compute_stats: Callable[[np.ndarray, np.ndarray], np.ndarray],
    iterations: int,
) -> Topics:
    for iteration in range(1, iterations + 1):
        prior = model.document_prior
        stats = compute_stats(model.likelihoods(), prior)
        rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        weights = (1 - rate) * model.weights + rate * (stats[:-2] + model.term_prior)
        model = Topics(
            weights, _update_prior(prior, stats[-2] / stats[-1], rate), model.term_prior
        )
    return model


def _sum_sufficient_stats(
    parts: RDD, likelihoods: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    topics = parts.context.broadcast(likelihoods)
    stats = _sum_matrices(
        _map_with_topics(parts, partial(_compute_sufficient_stats, prior=prior), topics)
    )
    topics.destroy()
    return stats


def _init_online_weights(
    spark: SparkSession, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Return MLlib's random initial weights. For a given seed they depend only on the shape, not on the documents."""
    vector = to_ml_vector(F.create_map(F.lit(0), F.lit(1.0)), shape[0])
    placeholder = spark.range(0, 1, numPartitions=1).select(vector.alias("features"))
    return (
        LDA(k=shape[1], maxIter=0, optimizer="online", seed=seed)
        .fit(placeholder)
        .topicsMatrix()
        .toArray()
    )


def _compute_sufficient_stats(
    blocks: EncodedBlocks, topics: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the term-topic weights plus two rows: the summed log topic proportions and the document count."""
    stats = np.zeros((len(topics) + 2, len(prior)))
    for block in inference.decode_blocks(blocks):
        log_proportions = inference.dirichlet_expectation(
            inference.accelerated_posteriors(block, topics, prior)
        )
        stats[:-2] += inference.weight_by_term(block, topics, np.exp(log_proportions))[
            1
        ]
        stats[-2] += log_proportions.sum(axis=0)
        stats[-1] += len(log_proportions)
    return stats


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, provided all values stay positive."""

    def trigamma(x: np.ndarray) -> np.ndarray:
        return (inference.digamma(1.0001 * x) - inference.digamma(0.9999 * x)) / (
            0.0002 * x
        )

    neg_hessian = np.diag(trigamma(prior)) - trigamma(prior.sum())
    new_prior = prior + rate * np.linalg.solve(
        neg_hessian, mean_log_proportions - inference.dirichlet_expectation(prior)
    )
    return new_prior if (new_prior > 0).all() else prior


def _prepare_partitions(
    documents: DataFrame, prepare: Callable[[pa.ListArray, pa.ListArray], object]
) -> RDD:
    """Apply ``prepare`` to each non-empty partition. Partitions are loaded whole, so their size must be bounded."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {"packed": [pickle.dumps(pa.concat_batches(batches).columns)]}
            )

    serialized = documents.mapInArrow(serialize_partition, "packed binary").rdd
    return serialized.map(lambda row: prepare(*pickle.loads(row.packed)))


def _map_with_topics(parts: RDD, func: Callable[..., object], topics: Broadcast) -> RDD:
    """Apply ``func`` to each partition's data and the broadcast topics."""
    return parts.map(lambda part: func(part, topics.value))


def _cached(parts: RDD, caches: ExitStack) -> RDD:
    """Persist an RDD and register it to be unpersisted when ``caches`` is closed."""
    caches.callback(parts.unpersist)
    return parts.persist(StorageLevel.MEMORY_AND_DISK)


def _sum_matrices(matrices: RDD) -> np.ndarray:
    """Sum the matrices, using ``treeReduce`` to pre-aggregate on the executors when there are many partitions."""
    return (
        matrices.treeReduce(add)
        if matrices.getNumPartitions() > _SUMS_AT_ONCE
        else matrices.reduce(add)
    )
