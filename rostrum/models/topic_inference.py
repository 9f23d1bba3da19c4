"""Executor-side LDA inference on blocks of documents, with the topics held fixed."""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa

_BLOCK_CELLS = 1 << 20
_TOLERANCE = 1e-3
_TINY = 1e-100
# Drop converged documents from a block once at most this fraction of it is still active.
_WORTH_SHRINKING = 0.7
# Extrapolation may not converge, so fall back to plain fixed-point updates, which do, after this many iterations.
_LEAPS = 100
_LONGEST_LEAP = 64
# float32 can resolve the tolerance for documents up to this total weight, and can represent _FLOOR squared.
_SINGLE_PRECISION_WEIGHT = 2000
_FLOOR = 1e-15

# Documents of similar length as (input row indices, term matrix, weight matrix), padded with weight 0.
# A plain tuple lets executors read cached blocks without having this package installed.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Dictionary-encoded blocks: the term and weight of each distinct entry, plus (row indices, code matrix) per block.
EncodedBlocks = tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]


def blocks(terms: pa.ListArray, weights: pa.ListArray, topics: int) -> Iterator[Block]:
    """Batch non-empty sparse vectors into blocks of bounded size. A vector's padding depends only on its length."""
    lengths = terms.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    terms = terms.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    terms = terms.astype(np.min_scalar_type(terms.max(initial=0)))
    step = 1 << np.maximum(np.frexp(lengths)[1] - 2, 3)
    widths = -(-lengths // step) * step
    for width in np.unique(widths[lengths > 0]):
        bucket = np.flatnonzero(widths == width)
        cols = np.arange(width)
        max_rows = _BLOCK_CELLS // (width * topics) + 1
        for rows in np.array_split(bucket, -(-len(bucket) // max_rows)):
            last_col = lengths[rows, None] - 1
            indices = starts[rows, None] + np.minimum(cols, last_col)
            yield rows, terms[indices], weights[indices] * (cols <= last_col)


def coded_blocks(
    terms: pa.ListArray, weights: pa.ListArray, topics: int
) -> EncodedBlocks:
    """Build losslessly dictionary-encoded :func:`blocks`, which are compact because a term has few distinct weights."""
    values = weights.flatten().dictionary_encode()
    n_values = max(len(values.dictionary), 1)
    entries = pa.array(
        terms.flatten().to_numpy() * np.int64(n_values) + values.indices.to_numpy()
    ).dictionary_encode()
    term_ids, value_ids = np.divmod(entries.dictionary.to_numpy(), n_values)
    # Padding repeats a document's last term, so each term needs an extra dictionary entry with weight 0.
    pad_terms, pad_ids = np.unique(term_ids, return_inverse=True)
    code_dtype = np.min_scalar_type(len(term_ids) + len(pad_terms))
    offsets = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
    codes, mask = (
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (entries.indices, np.ones(len(entries), "b"))
    )
    matrices = [
        (
            rows.astype(np.int32),
            np.where(valid, block_codes, len(term_ids) + pad_ids[block_codes]).astype(
                code_dtype
            ),
        )
        for rows, block_codes, valid in blocks(codes, mask, topics)
    ]
    return (
        np.append(term_ids, pad_terms),
        np.pad(values.dictionary.to_numpy()[value_ids], (0, len(pad_terms))),
        matrices,
    )


def decode_blocks(encoded: EncodedBlocks) -> Iterator[Block]:
    """Decode the output of :func:`coded_blocks` one block at a time."""
    terms, weights, matrices = encoded
    for rows, codes in matrices:
        codes = codes.astype(np.intp)
        yield rows, terms.take(codes), weights.take(codes)


def divide(
    likelihoods: np.ndarray, weights: np.ndarray, leanings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each entry's weight across topics in proportion to ``likelihoods`` times ``leanings``.

    ``leanings`` holds each document's unnormalised topic proportions. Returns the document-topic weights and
    each entry's scaling factor.
    """
    factors = np.matmul(likelihoods, leanings[:, :, None])[:, :, 0]
    factors += _TINY
    np.divide(weights, factors, out=factors)
    return np.matmul(factors[:, None, :], likelihoods)[:, 0] * leanings, factors


def weight_by_term(
    block: Block, topics: np.ndarray, leanings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate a block's weight to the columns of ``topics`` with :func:`divide`, and sum by document and by term."""
    _, terms, weights = block
    terms = terms.astype(np.intp, copy=False)
    doc_topic_weights, factors = divide(topics.take(terms, axis=0), weights, leanings)
    sums = [
        np.bincount(terms.ravel(), (factors * theta[:, None]).ravel(), len(topics))
        for theta in leanings.T
    ]
    return doc_topic_weights, topics * np.transpose(sums)


def posteriors(block: Block, topics: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Infer the Dirichlet parameters of each document's topic mixture. Documents converge independently."""

    def update(
        _: int, gamma: np.ndarray, likelihoods: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        updated = divide(likelihoods, weights, exp_digamma(gamma))[0] + prior
        return updated, updated - gamma, updated

    _, terms, weights = block
    return _iterate_until_converged(update, topics.take(terms, axis=0), weights)


def accelerated_posteriors(
    block: Block, topics: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Compute :func:`posteriors` to the same tolerance, extrapolating after every two updates.

    Uses SQUAREM (Varadhan and Roland, 2008). If there are several stable fixed points, it may converge to a
    different one than plain updates do.
    """
    _, terms, weights = block
    dtype = (
        np.float32
        if weights.sum(axis=1).max() <= _SINGLE_PRECISION_WEIGHT
        else np.float64
    )
    scaled_topics = np.maximum(
        topics / (topics.max(axis=1, keepdims=True) + _TINY), _FLOOR
    ).astype(dtype)
    prior, ones = prior.astype(dtype), np.ones(len(prior), dtype)

    def update(
        n_iter: int, gamma: np.ndarray, likelihoods: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        gamma1 = divide(likelihoods, weights, exp_digamma(gamma) + _FLOOR)[0] + prior
        gamma2 = divide(likelihoods, weights, exp_digamma(gamma1) + _FLOOR)[0] + prior
        delta1, delta2 = gamma1 - gamma, gamma2 - gamma1
        if n_iter >= _LEAPS:
            return gamma2, delta2, gamma2
        curvature = delta2 - delta1
        step = np.sqrt(
            (delta1 * delta1) @ ones / ((curvature * curvature) @ ones + _FLOOR)
        ).clip(1, _LONGEST_LEAP)[:, None]
        # Clamp from below: a topic extrapolated to zero could never recover.
        return (
            gamma2,
            delta2,
            np.maximum(
                gamma + step * (2 * delta1 + step * curvature),
                0.25 * gamma2 + 0.75 * prior,
            ),
        )

    return _iterate_until_converged(
        update, scaled_topics.take(terms, axis=0), weights.astype(dtype)
    )


def _iterate_until_converged(
    update: Callable[..., tuple[np.ndarray, ...]],
    likelihoods: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Apply ``update``, which returns (new parameters, last delta, next iterate), until every document converges."""
    n_docs, _, n_topics = likelihoods.shape
    result = np.empty((n_docs, n_topics))
    gamma = np.ones((n_docs, n_topics), weights.dtype)
    rows, active, ones = (
        np.arange(n_docs),
        np.ones(n_docs, bool),
        np.ones(n_topics, weights.dtype),
    )
    iterations = count()
    while len(rows):
        updated, delta, gamma = update(next(iterations), gamma, likelihoods, weights)
        converged = np.flatnonzero(
            active & ~(np.abs(delta) @ ones > _TOLERANCE * n_topics)
        )
        result[rows[converged]], active[converged] = updated[converged], False
        if np.count_nonzero(active) <= _WORTH_SHRINKING * len(rows):
            state = rows, likelihoods, weights, gamma, active
            rows, likelihoods, weights, gamma, active = [
                array.compress(active, axis=0) for array in state
            ]
    return result


def documents_bound(block: Block, topics: np.ndarray, prior: np.ndarray) -> float:
    """Compute the documents' contribution to the variational lower bound (ELBO) on the log-likelihood."""
    _, terms, weights = block
    gamma = posteriors(block, topics, prior)
    term_probs = np.matmul(
        topics.take(terms, axis=0), np.exp(dirichlet_expectation(gamma))[:, :, None]
    )[:, :, 0]
    return float(
        (weights * np.log(term_probs + _TINY)).sum()
    ) - dirichlet_kl_divergence(gamma, prior)


def dirichlet_kl_divergence(rows: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergences of Dirichlet distributions from their prior."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_beta(parameters: np.ndarray) -> np.ndarray:
        return log_gamma(parameters).sum(axis=-1) - log_gamma(parameters.sum(axis=-1))

    return float(
        ((rows - prior) * dirichlet_expectation(rows)).sum()
        + (log_beta(prior) - log_beta(rows)).sum()
    )


def dirichlet_expectation(rows: np.ndarray) -> np.ndarray:
    """Compute ``E[log(theta)]`` for each row, where ``theta ~ Dirichlet(row)``."""
    return digamma(rows) - digamma(rows.sum(axis=-1, keepdims=True))


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the derivative of the log-gamma function to at least six decimal places."""
    exp_shifted, correction = _digamma_parts(x)
    return np.log(exp_shifted) + correction


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute the exponential of :func:`digamma`."""
    exp_shifted, correction = _digamma_parts(x)
    return exp_shifted * np.exp(correction)


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``exp(digamma(x + 4))`` from its asymptotic series, and ``digamma(x) - digamma(x + 4)``."""
    z, u = x + 3.5, x * (x + 3)
    r = 1 / (z * z)
    return z * (((10313 / 2903040 * r - 37 / 5760) * r + 1 / 24) * r + 1), (
        -4 * x - 6
    ) * (u + 1) / ((u + 2) * u)
