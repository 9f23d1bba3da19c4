"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one row. They are joined on
the blocking keys from :mod:`rostrum.llm.golay`, which have no false negatives, and each candidate pair's Hamming
distance is verified. Hot keys are split into tiles. Instead of emitting every matching pair, each task emits only
enough edges to preserve connectivity.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rostrum.llm import golay
from rostrum.llm.batches import (
    concat_ranges,
    run_starts,
    iter_text_chunks,
    rebatch_by_group,
)
from rostrum.llm.inputs import texts
from rostrum.llm.skew import salted_join
from rostrum.operators.components import connected_components, to_star_edges
from rostrum.workspace import materialize_as_table

_SEED = 42
_FINGERPRINT_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1 << 18
_TILE_KEYS = ["key", "low", "high"]


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit fingerprint whose bits are those set in over half of the word shingles' XXH64 hashes.

    Words are delimited by ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return simhash(text, len(words))
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    tile_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance`` (0 to 4).

    Returns each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    ``tile_rows``, the number of fingerprints per side of a tile, only affects speed and memory.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"max_distance must be from 0 to {golay.MAX_DISTANCE}, and shingle_words positive."
        )

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in column.to_pylist()], pa.int64()
        )

    texts_df = texts(documents, id_column, text_column)
    fingerprints = materialize_as_table(
        texts_df.select(
            "id", fingerprint(F.col("text").cast("binary")).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize_as_table(distinct_df, "classes")

    nodes = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, tile_rows)
    )
    labelled = distinct_df.join(
        nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize_as_table(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "labelled-classes",
    )
    components = labelled.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("members")
    )
    lookup_df = salted_join(
        labelled,
        materialize_as_table(components, "components"),
        "component",
        "members",
        F.col("fingerprint"),
    )
    lookup_df = materialize_as_table(
        lookup_df.select("fingerprint", "copies", "component_id"), "named-classes"
    )
    result_df = salted_join(
        fingerprints, lookup_df, "fingerprint", "copies", F.col("id")
    )
    return result_df.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values as all pairs within ``max_distance`` do."""
    # Exploding the keys grows the table about 100x, so its size on disk is a poor guide to the partition count.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    keyed_df = repartitioned_df.mapInArrow(
        _explode_fuzzy_keys, "key long, fingerprint long"
    )
    hot_keys = (
        keyed_df.groupBy("key")
        .agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiles = (
        keyed_df.join(materialize_as_table(hot_keys, "crowded-keys"), "key", "left")
        .withColumn("block", F.pmod(F.hash("fingerprint"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            "key",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("byte").alias("side"),
            "fingerprint",
        )
    )
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "side"
    )
    return sorted_tiles.mapInArrow(
        partial(_iter_verified_edges, max_distance=max_distance), "a long, b long"
    )


def _explode_fuzzy_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _FINGERPRINT_BATCH_SIZE):
            keys, fingerprints = golay.fuzzy_keys(
                batch["fingerprint"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
            )
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _iter_verified_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, *_TILE_KEYS):
        keys = batch["key"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        a = b = fingerprints[:0]
        for left, right in _iter_candidate_pairs(batch):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            left, right = left[is_match], right[is_match]
            # A matching pair shares many keys, so deduplicate by keeping it only under its canonical key.
            canonical = (
                golay.shared_key(fingerprints[left], fingerprints[right]) == keys[left]
            )
            a, b = to_star_edges(
                np.append(a, fingerprints[left[canonical]]),
                np.append(b, fingerprints[right[canonical]]),
            )
        yield pa.record_batch({"a": a, "b": b})


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs to compare, across a tile's two sides or within a diagonal tile."""
    key, low, high, side = (tiles[name].to_numpy() for name in (*_TILE_KEYS, "side"))
    row_indices = np.arange(tiles.num_rows)

    def run_ends(*columns: np.ndarray) -> np.ndarray:
        bounds = np.append(run_starts(*columns), len(row_indices))
        return np.repeat(bounds[1:], np.diff(bounds))

    right_starts = np.where(
        low == high, row_indices + 1, run_ends(key, low, high, side)
    )
    pair_counts = run_ends(key, low, high) - right_starts
    for chunk in np.split(
        row_indices, run_starts(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)[1:]
    ):
        yield np.repeat(chunk, pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )
