"""Deep-shallow suffix sorting for one partition of a suffix array.

Follows Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm" (2004). Multikey
quicksort separates the suffixes that differ early. Groups that are still tied at the shallow depth are inserted into
blind tries, which inspect a suffix only at branching positions and then compare it with a single leaf. Every step
is vectorized across all buckets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rostrum.llm.batches import concat_ranges

_WORD = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def deep_shallow_sort(
    text: np.ndarray,
    suffixes: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of suffixes of ``text`` by their first ``depth`` bytes. No suffix may be shorter than that.

    ``suffixes`` holds the start positions, grouped by bucket. Returns the suffix array and a boolean mask of the
    entries whose first ``depth`` bytes equal those of the previous entry in the same bucket.
    """
    suffix_array = suffixes.copy()
    tied = np.zeros(len(suffix_array), bool)
    shallow_depth = min(shallow_depth, depth) // _WORD * _WORD
    tie_starts, tie_sizes = _multikey_quicksort(
        text, suffix_array, bucket_sizes, shallow_depth
    )
    if len(tie_starts):
        indices = concat_ranges(tie_starts, tie_sizes)
        suffix_array[indices], tied[indices] = _BlindTries(
            text, suffix_array[indices], tie_sizes, depth
        ).traverse()
    return suffix_array, tied


def _multikey_quicksort(
    text: np.ndarray, suffix_array: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort in place to ``max_depth`` bytes, one 64-bit word at a time. Return the starts and sizes of tied groups."""
    words = np.ndarray(max(len(text) - _WORD + 1, 0), ">u8", text, strides=(1,))
    starts = np.cumsum(sizes) - sizes
    depths = np.zeros_like(sizes)
    tie_starts, tie_sizes = [], []
    while True:
        is_tied = (sizes > 1) & (depths >= max_depth)
        is_unsorted = (sizes > 1) & (depths < max_depth)
        tie_starts.append(starts[is_tied])
        tie_sizes.append(sizes[is_tied])
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        if not len(starts):
            return np.concatenate(tie_starts), np.concatenate(tie_sizes)

        indices = concat_ranges(starts, sizes)
        group_ids = np.repeat(np.arange(len(starts)), sizes)
        suffixes = suffix_array[indices]
        keys = words[suffixes + depths[group_ids]].astype(np.uint64)
        pivots = words[suffix_array[starts + sizes // 2] + depths].astype(np.uint64)[
            group_ids
        ]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        suffix_array[indices] = suffixes[np.argsort(partition_ids, kind="stable")]

        # After three-way partitioning, only the partition equal to the pivot advances to the next word.
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, _WORD, 0]).ravel()


class _BlindTries:
    """One binary blind trie per group of suffixes. Each node stores only the position of its branching bit.

    ``links`` stores the root of each trie, followed by the two children of each node. A link to the leaf of
    suffix ``i`` is encoded as ``~i``. ``leaf_of`` maps each suffix to its leaf, which equal suffixes share.
    """

    def __init__(
        self, text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.text = text
        self.strings = sliding_window_view(text, depth)
        self.suffixes = suffixes
        self.tries, self.nodes = len(sizes), 0
        self.trie_of = np.repeat(np.arange(self.tries), sizes)
        self.bits = np.empty(len(suffixes), np.int64)
        self.links = np.empty(self.tries + 2 * len(suffixes), np.int64)
        self.leaf_of = np.full(len(suffixes), -1)

        group_starts = np.cumsum(sizes) - sizes
        self.links[: self.tries], self.leaf_of[group_starts] = (
            ~group_starts,
            group_starts,
        )
        pending = np.flatnonzero(self.leaf_of < 0)
        while len(pending):
            self._insert(pending)
            pending = np.random.default_rng(0).permutation(
                pending[self.leaf_of[pending] < 0]
            )

    def _insert(self, suffix_ids: np.ndarray) -> None:
        """Insert suffixes. If several would split the same link, insert the first and leave the rest pending."""
        leaves = ~self.links[
            self._descend(
                suffix_ids, np.full(len(suffix_ids), 8 * self.strings.shape[1])
            )
        ]
        bits = self._first_difference(suffix_ids, leaves)
        is_duplicate = bits < 0
        self.leaf_of[suffix_ids[is_duplicate]] = leaves[is_duplicate]

        suffix_ids = suffix_ids[~is_duplicate]
        bits = bits[~is_duplicate]
        links, first_indices = np.unique(
            self._descend(suffix_ids, bits), return_index=True
        )
        suffix_ids = suffix_ids[first_indices]
        bits = bits[first_indices]
        nodes = self.nodes + np.arange(len(suffix_ids))
        children = self.tries + 2 * nodes
        side = self._bit(suffix_ids, bits)
        self.links[children + side], self.links[children + 1 - side] = (
            ~suffix_ids,
            self.links[links],
        )
        self.links[links], self.bits[nodes], self.leaf_of[suffix_ids] = (
            nodes,
            bits,
            suffix_ids,
        )
        self.nodes += len(suffix_ids)

    def _descend(self, suffix_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the link at which each suffix reaches a leaf, or a node that branches at or after its stop bit."""
        links = self.trie_of[suffix_ids]
        active = np.arange(len(suffix_ids))
        while len(active):
            active = active[self.links[links[active]] >= 0]
            active = active[self.bits[self.links[links[active]]] < stop_bits[active]]
            nodes = self.links[links[active]]
            links[active] = (
                self.tries + 2 * nodes + self._bit(suffix_ids[active], self.bits[nodes])
            )
        return links

    def _bit(self, suffix_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.text[self.suffixes[suffix_ids] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _first_difference(
        self, suffix_ids: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return the first bit at which each suffix differs from its leaf, or -1. Compares in cache-sized blocks."""
        left = self.suffixes[suffix_ids]
        right = self.suffixes[leaves]
        block_size = max((1 << 18) // self.strings.shape[1], 1)
        blocks = (
            slice(start, start + block_size)
            for start in range(0, len(left), block_size)
        )
        offsets = np.concatenate(
            [
                (self.strings[left[b]] != self.strings[right[b]]).argmax(axis=1)
                for b in blocks
            ]
        )
        difference = self.text[left + offsets] ^ self.text[right + offsets]
        return np.where(difference > 0, 8 * offsets + _LEADING_ZEROS[difference], -1)

    def traverse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted within each trie, and a mask of those equal to the previous suffix."""
        frontier = self.links[: self.tries]
        while (is_internal := frontier >= 0).any():
            children = self.tries + 2 * frontier[is_internal]
            left = np.flatnonzero(is_internal) + np.arange(len(children))
            frontier = np.repeat(frontier, 1 + is_internal)
            frontier[left], frontier[left + 1] = (
                self.links[children],
                self.links[children + 1],
            )
        rank = np.empty(len(self.suffixes), np.int64)
        rank[~frontier] = np.arange(len(frontier))
        order = np.argsort(rank[self.leaf_of], kind="stable")
        return self.suffixes[order], np.diff(self.leaf_of[order], prepend=-1) == 0
