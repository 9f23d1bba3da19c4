"""Executor-side helpers for Arrow batches and NumPy arrays."""

import re
from collections.abc import Iterable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa

_SLICE_LENGTH = 1 << 18
_MINI_BATCH_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the polynomial hash base and of its inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(count, pow(_HASH_BASE, exponent, 1 << 64), np.uint64))
        for exponent in (1, -1)
    )


class SpanHasher:
    """Vectorized rolling hash over spans of an array. Powers of the hash base are cached between calls."""

    def __init__(self):
        self._powers, self._inverses = rolling_powers(0)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the unsigned 64-bit polynomial hash of each ``values[start:end]``. Spans must not start at 0."""
        if len(self._powers) < len(values):
            self._powers, self._inverses = rolling_powers(2 * len(values))
        prefix_sums = np.cumsum(values * self._powers[: len(values)])
        return (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * self._inverses[
            starts - 1
        ]


def iter_mini_batches(column: pa.Array) -> Iterator[list[bytes]]:
    """Yield a binary column's texts in mini-batches large enough to vectorize but small enough for the CPU cache."""
    batch, batch_bytes = [], 0
    for text in column:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1]) + 1
        if batch_bytes >= _MINI_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the numeric ``keys``."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        if not combined.num_rows:
            continue
        last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def iter_text_chunks(text: AnyStr) -> Iterator[AnyStr]:
    """Split a long text into chunks at whitespace, to avoid holding all of its tokens in memory at once."""
    whitespace_pattern = r"\s" if isinstance(text, str) else rb"\s"
    start = 0
    while len(text) - start > _SLICE_LENGTH and (
        match := re.compile(whitespace_pattern).search(text, start + _SLICE_LENGTH)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
