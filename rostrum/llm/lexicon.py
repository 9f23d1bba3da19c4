"""Vectorized lookup of the longest matching lexicon term for each word in a text.

A word is a lowercased run of letters and digits. Its *terms* are the word with a trailing space, and the prefixes of
that string of four to eight characters (stems, which rare words share). The empty term matches every word.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from rostrum.llm.batches import SpanHasher, iter_text_chunks

STEM_LENGTHS = (4, 5, 6, 7, 8)
_SPACE = ord(" ")
_FILTER_BITS = 20

# Maps each Basic Multilingual Plane character to lowercase, or to a space if it is not alphanumeric.
# Higher code points are clipped to the last entry.
_CHAR_TABLE = np.array(
    [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in map(chr, range(1 << 16))],
    "<u2",
)


def _normalize_chars(text: str) -> np.ndarray:
    return _CHAR_TABLE.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )


def iter_word_batches(text: str) -> Iterator[list[str]]:
    """Yield the words of a text in batches of bounded size."""
    return (
        _normalize_chars(chunk).tobytes().decode("utf-16-le").split()
        for chunk in iter_text_chunks(text)
    )


class Lexicon:
    """Terms indexed by 64-bit hash. The terms must be sorted by length, starting with the empty term."""

    def __init__(self, terms: Sequence[str]):
        self._hashes = SpanHasher()
        lengths = np.array([len(term) for term in terms], np.int64)
        ends = np.cumsum(lengths) + 1
        hashes = self._hashes(_normalize_chars("".join(terms)), ends - lengths, ends)
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[hashes >> (64 - _FILTER_BITS)] = True

    def match(self, text: str) -> np.ndarray:
        """Return a ``(3, num_words)`` array of each word's start, exclusive end and longest matching term's index."""
        matches, offset = [], -1
        for chunk in iter_text_chunks(text):
            chars = _normalize_chars(chunk)
            is_space = chars == _SPACE
            starts, ends = (
                (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
            )
            lengths = np.array([*STEM_LENGTHS, len(chars)])[:, None]
            hashes = self._hashes(
                chars, starts, np.minimum(starts + lengths, ends + 1)
            ).ravel()

            candidates = np.flatnonzero(self._may_hold[hashes >> (64 - _FILTER_BITS)])
            positions = np.searchsorted(self._sorted, hashes[candidates]) % len(
                self._sorted
            )
            term_ids = np.zeros((len(lengths), len(starts)), np.int32)
            term_ids.flat[candidates] = self._order[positions] * (
                self._sorted[positions] == hashes[candidates]
            )
            matches.append(
                np.array(
                    [starts + offset, ends + offset, term_ids.max(axis=0)], np.int32
                )
            )
            offset += len(chunk)
        return np.concatenate(matches, axis=1)
