"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, whose 12-bit index is the word's *home index*.
Decoding the word's one-bit neighbours gives either no other index or five more (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000). Two words at distance 2 share a
neighbour, and therefore an index. Two words at distance 1 share the lower of their home indices.

A fingerprint is split into three segments. Four differing bits can be distributed across them in only two ways:

- One segment matches exactly and another differs in at most two bits. The key combines the exact segment with an
  index of the other.
- Every segment differs, so at most one differs in two bits. The key combines one index from each segment, at most
  one of which is greater than its home index.

This yields about 130 keys of roughly 33 bits per fingerprint, with no false negatives within Hamming distance 4.
"""

from itertools import permutations

import numpy as np

MAX_DISTANCE = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_NO_INDEX = -1


def _remainders(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _build_correction_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build per-syndrome XOR masks that map a word's top 12 bits to its home index and its one or six near indices."""
    flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
    error_patterns = np.unique(
        flip_masks[:, None, None] | flip_masks[:, None] | flip_masks
    )
    coset_leaders = error_patterns[np.argsort(_remainders(error_patterns))]
    neighbour_corrections = (
        flip_masks
        ^ coset_leaders[
            np.arange(len(coset_leaders))[:, None] ^ _remainders(flip_masks)
        ]
    )
    near_masks = np.full((len(coset_leaders), 6), _NO_INDEX)
    for syndrome, masks in enumerate(neighbour_corrections >> _CHECK_BITS):
        distinct_masks = np.unique(masks)
        near_masks[syndrome, : len(distinct_masks)] = distinct_masks
    return coset_leaders >> _CHECK_BITS, near_masks


_CHECKS = _remainders(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
_TO_HOME, _TO_NEAR = _build_correction_tables()


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _CHECKS[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words >> _CHECK_BITS) ^ _TO_HOME[_syndromes(words)]


def near_indices(words: np.ndarray) -> np.ndarray:
    """Return the decoded indices of each word and its one-bit neighbours, padded to six columns with negatives."""
    return (words >> _CHECK_BITS)[:, None] ^ _TO_NEAR[_syndromes(words)]


def _split_segments(fingerprints: np.ndarray) -> np.ndarray:
    return np.stack(
        [(fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS]
    )


def _pair_key(
    exact_pos: np.ndarray | int,
    fuzzy_pos: np.ndarray | int,
    word: np.ndarray,
    index: np.ndarray,
) -> np.ndarray:
    return (3 * exact_pos + fuzzy_pos) << 3 * _INDEX_BITS | word << _INDEX_BITS | index


def _triple_key(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return first << 2 * _INDEX_BITS | second << _INDEX_BITS | third


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate all keys for signed 64-bit fingerprints, as parallel arrays of keys and their fingerprints."""
    segments = _split_segments(fingerprints)
    segment_indices = [near_indices(segment) for segment in segments]
    keys = [
        _pair_key(
            exact_pos,
            fuzzy_pos,
            segments[exact_pos][:, None],
            segment_indices[fuzzy_pos],
        )
        for exact_pos, fuzzy_pos in permutations(range(3), 2)
    ]

    shapes = [(-1, 6, 1, 1), (-1, 1, 6, 1), (-1, 1, 1, 6)]
    triple_keys = _triple_key(
        *(indices.reshape(shape) for indices, shape in zip(segment_indices, shapes))
    )
    num_above_home = sum(
        (indices > decode(segment)[:, None]).reshape(shape)
        for indices, segment, shape in zip(segment_indices, segments, shapes)
    )
    keys = np.hstack(
        [
            *keys,
            np.where(num_above_home <= 1, triple_keys, _NO_INDEX).reshape(
                len(fingerprints), -1
            ),
        ]
    )
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))


def shared_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one shared key per fingerprint pair, regardless of order. Pairs must be within Hamming distance 4."""
    left_segments = _split_segments(left)
    right_segments = _split_segments(right)
    diff_bits = left_segments ^ right_segments
    distances = np.bitwise_count(diff_bits)
    common_neighbours = np.minimum(left_segments, right_segments) ^ (
        diff_bits & -diff_bits
    )
    common_indices = np.where(
        distances <= 1,
        np.minimum(decode(left_segments), decode(right_segments)),
        decode(common_neighbours),
    )

    exact_pos, fuzzy_pos, _ = np.argsort(distances, axis=0, kind="stable")
    pair_indices = np.arange(len(left))
    pair_keys = _pair_key(
        exact_pos,
        fuzzy_pos,
        left_segments[exact_pos, pair_indices],
        common_indices[fuzzy_pos, pair_indices],
    )
    return np.where(
        distances[exact_pos, pair_indices] == 0, pair_keys, _triple_key(*common_indices)
    )
