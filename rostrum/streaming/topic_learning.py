"""Online training of a topic model on the feed.

MLlib cannot resume a fit, so the model's term-topic weights are stored in a table and updated by stepwise EM
(Liang and Klein, "Online EM for unsupervised models", NAACL 2009): each micro-batch's expected term-topic weights
are added to the current weights, which decay exponentially.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum.functions.vectors import ml_indices, ml_values
from rostrum.models import topic_inference as inference
from rostrum.models.topic_model import DEFAULT_TOPICS, TopicModel, rank_topic_terms
from rostrum.operators.documents import with_terms
from rostrum.operators.reports import create_small_dataframe
from rostrum.sources.stored_table import StoredTable
from rostrum.streaming.feed import deduplicate_text_deliveries, for_each_batch

HALF_LIFE = 1_000_000

_STATE_SCHEMA = (
    "term_id int, term string, topic_weights array<double>, deliveries bigint"
)
REPORT_SCHEMA = "topic int, rank int, term string, weight double, initial_weight double, deliveries bigint"

# The pseudo-counts of MLlib's EM: per term and topic, and per document over all topics.
_TERM_SMOOTHING = 0.1
_DOCUMENT_SMOOTHING = 50.0
_E_STEP_ITERATIONS = 20


def learn_topics(
    feed: DataFrame,
    model: TopicModel,
    folder: str,
    half_life: float = HALF_LIFE,
    num_words: int = DEFAULT_TOPICS.words,
) -> DataFrame:
    """Train once on each delivered text, warm-starting from ``model``, and return each topic's current top terms.

    Earlier weights decay by half every ``half_life`` deliveries. Each row holds the term's probability
    (``weight``), its ``initial_weight`` in the starting model and the number of ``deliveries`` processed so far.
    """
    spark = feed.sparkSession
    terms = model.terms()
    initial_weights = model.term_topic_weights()
    state = StoredTable(spark, f"{folder}/topics", StructType.fromDDL(_STATE_SCHEMA))

    def load_state() -> tuple[np.ndarray, int]:
        rows = sorted(state.read().collect())
        return (
            (np.array([row.topic_weights for row in rows]), rows[0].deliveries)
            if rows
            else (initial_weights, 0)
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        (weights, num_processed), batch_size = load_state(), batch_df.count()
        expected_weights = _compute_expected_topic_weights(
            model.weigh(with_terms(batch_df)), weights
        )
        new_weights = weights * 0.5 ** (batch_size / half_life) + expected_weights
        rows = [
            (term_id, term, new_weights[term_id].tolist(), num_processed + batch_size)
            for term_id, term in enumerate(terms)
        ]
        state.replace(
            create_small_dataframe(spark, rows, _STATE_SCHEMA).coalesce(1), batch_id
        )

    for_each_batch(deduplicate_text_deliveries(feed), folder, train_on_batch)
    weights, num_processed = load_state()
    initial_probs = dict(
        zip(
            terms, (initial_weights / initial_weights.sum(axis=0)).tolist(), strict=True
        )
    )
    rows = [
        (*row, initial_probs[row.term][row.topic], num_processed)
        for row in rank_topic_terms(weights, terms, num_words)
    ]
    return create_small_dataframe(spark, rows, REPORT_SCHEMA)


def _compute_expected_topic_weights(
    documents: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Return the expected weight of each term in each topic, summed over the documents."""
    smoothed = weights + _TERM_SMOOTHING
    topics = smoothed / smoothed.sum(axis=0)

    def run_partition_e_step(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(topics)
        for batch in batches:
            for block in inference.blocks(*batch.columns, topics.shape[1]):
                total += _run_block_e_step(block, topics)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "weight": total.flat[nonzero_indices]}
        )

    vectors = documents.select(
        ml_indices("weights").alias("ids"), ml_values("weights").alias("values")
    )
    cell_sums = (
        vectors.mapInArrow(run_partition_e_step, "cell bigint, weight double")
        .groupBy("cell")
        .agg(F.sum("weight"))
        .toArrow()
    )
    expected_weights = np.zeros_like(topics)
    expected_weights.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return expected_weights


def _run_block_e_step(block: inference.Block, topics: np.ndarray) -> np.ndarray:
    """Iteratively estimate the topic mixtures of a block's documents and return the expected term-topic weights."""
    rows, term_ids, weights = block
    likelihoods = topics.take(term_ids, axis=0)
    mixtures = np.ones((len(rows), topics.shape[1]))
    for _ in range(_E_STEP_ITERATIONS - 1):
        mixtures = (
            inference.divide(likelihoods, weights, mixtures)[0]
            + _DOCUMENT_SMOOTHING / topics.shape[1]
        )
    return inference.weight_by_term(block, topics, mixtures)[1]
