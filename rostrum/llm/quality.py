"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). L1 regularization
keeps most weights at exactly zero. Learners train in parallel on separate partitions of the training set, and Spark
averages their states after each epoch. Text hashes determine learner assignment and example order, so the model does
not depend on input partitioning. Scoring is one sparse dot product per document, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.batches import (
    SpanHasher,
    iter_mini_batches,
    mix64,
    run_starts,
    iter_text_chunks,
)
from rostrum.llm.inputs import MAX_TRAINING_ROWS, labelled_texts, texts
from rostrum.workspace import materialize_as_table

# UTF-8 byte classes. A token is a newline, a word, or a run of ASCII punctuation.
_LINE_END, _SPACE = 1, 2
_BYTE_CLASSES = bytes(
    re.match(rb"(\n)|(\s)|([\w\x80-\xff])|(.)", bytes([byte])).lastindex
    for byte in range(256)
)
# Reserved feature indices: the intercept, and the count of n-grams that repeat the immediately preceding n-gram.
_INTERCEPT, _ECHO, _FIRST_NGRAM = 0, 1, 2
_INTERCEPT_VALUE = 0.2
# State deltas are quantized to integer multiples of this unit, so the result does not depend on summation order.
_DELTA_UNIT = 2.0**-30


@dataclass(frozen=True)
class QualitySettings:
    """Feature settings, FTRL hyperparameters (named as in the paper) and training limits."""

    ngram_words: int = 2
    hash_bits: int = 18
    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 4
    learners: int = 8
    max_training_rows: int = MAX_TRAINING_ROWS

    @property
    def width(self) -> int:
        """The number of features."""
        return _FIRST_NGRAM + (1 << self.hash_bits)

    def features(
        self, batch: Sequence[bytes], hasher: SpanHasher
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build a sparse matrix of L2-normalized n-gram counts, with one row per full text.

        Returns the row start offsets, the feature indices (ascending within each row) and their values.
        """
        text_indices, tokens = _hash_tokens(batch, hasher)
        row_offsets = text_indices * self.width
        ngrams = tokens
        occurrences = [np.arange(len(batch)) * self.width + _INTERCEPT]
        for n in range(1, self.ngram_words + 1):
            if n > 1:
                ngrams = mix64(ngrams[:-1]) + tokens[n - 1 :]
            flat_indices = (
                row_offsets[n - 1 :]
                + (ngrams >> (64 - self.hash_bits)).view(np.int64)
                + _FIRST_NGRAM
            )
            occurrences.append(flat_indices[_same_text_mask(text_indices, n)])
            occurrences.append(
                row_offsets[2 * n - 1 :][
                    (ngrams[n:] == ngrams[:-n]) & _same_text_mask(text_indices, 2 * n)
                ]
                + _ECHO
            )

        flat_indices, counts = np.unique(
            np.concatenate(occurrences), return_counts=True
        )
        row_indices = flat_indices // self.width
        starts = run_starts(row_indices)
        counts[starts] = 0
        values = (
            counts / np.sqrt(np.add.reduceat(counts**2, starts).clip(1))[row_indices]
        )
        values[starts] = _INTERCEPT_VALUE
        return starts, flat_indices - row_indices * self.width, values

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums and the sums of squared gradients."""
        thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place for one example. Its two rows are the arguments to :meth:`weights`."""
        grad_sums, grad_sq_sums = state.take(indices, axis=1)
        weights = self.weights(grad_sums, grad_sq_sums)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        sigma = (
            np.sqrt(grad_sq_sums + gradient**2) - np.sqrt(grad_sq_sums)
        ) / self.alpha
        state[0].put(indices, grad_sums + gradient - sigma * weights)
        state[1].put(indices, grad_sq_sums + gradient**2)


def _hash_tokens(
    batch: Sequence[bytes], hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch of texts and return each token's text index and hash. ASCII letters are lowercased."""
    positions, hashes, offset = [], [], -1
    for chunk in iter_text_chunks(b" ".join(batch)):
        padded = b" %b " % chunk.lower()
        byte_classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
        boundaries = (
            np.flatnonzero(
                (byte_classes[1:] != byte_classes[:-1])
                | (byte_classes[1:] == _LINE_END)
            )
            + 1
        )
        start_indices = np.flatnonzero(byte_classes[boundaries] != _SPACE)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        # Zero bytes do not contribute to a polynomial hash, so mix in the token length as well.
        hashes.append(
            mix64(
                hasher(np.frombuffer(padded, np.uint8), starts, ends)
                + (ends - starts).view(np.uint64)
            )
        )
        positions.append(starts + offset)
        offset += len(chunk)
    text_ends = np.searchsorted(
        np.concatenate(positions), np.cumsum([len(text) + 1 for text in batch])
    )
    return np.repeat(
        np.arange(len(batch)), np.diff(text_ends, prepend=0)
    ), np.concatenate(hashes)


def _same_text_mask(text_indices: np.ndarray, window_size: int) -> np.ndarray:
    """Return whether each window of ``window_size`` consecutive tokens lies within a single text."""
    last = text_indices[window_size - 1 :]
    return text_indices[: len(last)] == last


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight for each of ``2 ** hash_bits`` hash buckets, regardless of training set size."""

    settings: QualitySettings
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        settings: QualitySettings = QualitySettings(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "QualityModel":
        """Train on at most ``max_training_rows`` labelled ids; see :func:`rostrum.llm.inputs.labelled_texts`.

        If there are no labelled texts, every score is 0.5.
        """

        @F.arrow_udf("indices array<int>, values array<float>")
        def extract_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for starts, indices, values in _iter_feature_matrices(columns, settings):
                offsets = np.append(starts, len(indices)).astype(np.int32)
                flat_arrays = indices.astype(np.int32), values.astype(np.float32)
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
                ]
                yield pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

        training = labelled_texts(
            documents,
            labels,
            label_column,
            settings.max_training_rows,
            id_column,
            text_column,
        )
        vectors = training.withColumn(
            "vector", extract_features(F.col("text").cast("binary"))
        )
        examples = materialize_as_table(
            vectors.select(
                F.xxhash64("text", "label").alias("key"), "label", "vector.*"
            ),
            "examples",
        )

        state = np.zeros((2, settings.width))
        for epoch in range(settings.epochs):
            state = state + _compute_mean_delta(examples, state, epoch, settings)
        return cls(settings, settings.weights(*state))

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id and ``score``, the predicted probability of label 1.

        Null and empty texts are scored on the intercept alone. Duplicate rows are preserved.
        """

        @F.arrow_udf("double")
        def predict_proba(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for starts, indices, values in _iter_feature_matrices(
                columns, self.settings
            ):
                yield pa.array(
                    _sigmoid(np.add.reduceat(self.weights[indices] * values, starts))
                )

        rows = texts(documents, id_column, text_column)
        return rows.select(
            F.col("id").alias(id_column),
            predict_proba(F.col("text").cast("binary")).alias("score"),
        )


def _iter_feature_matrices(
    columns: Iterator[pa.Array], settings: QualitySettings
) -> Iterator[tuple[np.ndarray, ...]]:
    hasher = SpanHasher()
    return (
        settings.features(batch, hasher)
        for column in columns
        for batch in iter_mini_batches(column)
    )


def _compute_mean_delta(
    examples: DataFrame, state: np.ndarray, epoch: int, settings: QualitySettings
) -> np.ndarray:
    """Run one epoch with one task per learner, and return the mean state delta."""
    shuffle_key = F.xxhash64("key", F.lit(epoch))
    deltas = (
        examples.repartitionById(
            settings.learners, F.pmod(shuffle_key, F.lit(settings.learners)).cast("int")
        )
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(
            partial(_train_learner, start=state, settings=settings),
            "index long, sums long, squares long",
        )
        .groupBy("index")
        .agg(*(F.sum(name).alias(name) for name in ("sums", "squares")))
    )
    indices, grad_sums, grad_sq_sums = (
        column.to_numpy()
        for column in materialize_as_table(deltas, "changes").toArrow().columns
    )
    total_delta = np.zeros_like(state)
    total_delta[:, indices] = grad_sums, grad_sq_sums
    return total_delta * _DELTA_UNIT / settings.learners


def _train_learner(
    batches: Iterator[pa.RecordBatch], start: np.ndarray, settings: QualitySettings
) -> Iterator[pa.RecordBatch]:
    """Train one learner on its examples in order, and yield its quantized state delta."""
    state = start.copy()
    for batch in batches:
        for label, indices, values in zip(
            batch["label"].to_pylist(), batch["indices"], batch["values"]
        ):
            settings.update(
                state, indices.values.to_numpy(), values.values.to_numpy(), label
            )
    changed_indices = np.flatnonzero((state != start).any(axis=0))
    grad_sums, grad_sq_sums = np.rint(
        (state - start)[:, changed_indices] / _DELTA_UNIT
    ).astype(np.int64)
    yield pa.record_batch(
        {"index": changed_indices, "sums": grad_sums, "squares": grad_sq_sums}
    )
