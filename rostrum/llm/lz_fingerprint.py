"""Lempel-Ziv fingerprints for estimating compression-based text similarity.

Texts are parsed as in LZ78: each phrase is the shortest next string that is not yet in the dictionary. A signature
holds the smallest hashes of the phrase set, and two signatures estimate the Jaccard similarity of their
sets (Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance", 2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from rostrum.llm.inputs import texts

SIGNATURE_SIZE = 128
_DICTIONARY_PHRASES = 1 << 20
_BYTES_AT_ONCE = 1 << 16


def iter_phrase_dictionaries(text: bytes) -> Iterator[set[bytes]]:
    """Yield a text's LZ78 dictionaries. As in a compressor, the dictionary resets after about a million phrases."""
    phrases, phrase = set(), b""
    for start in range(0, len(text), _BYTES_AT_ONCE):
        for byte in memoryview(text)[start : start + _BYTES_AT_ONCE].cast("c"):
            phrase += byte
            if phrase not in phrases:
                phrases.add(phrase)
                phrase = b""
        if len(phrases) >= _DICTIONARY_PHRASES:
            yield phrases
            phrases = set()
    yield phrases


def _smallest_hashes(text: bytes, size: int) -> np.ndarray:
    smallest = np.empty(0, np.int32)
    for phrases in iter_phrase_dictionaries(text):
        hashes = np.fromiter(
            map(xxh32_intdigest, phrases), np.uint32, len(phrases)
        ).view(np.int32)
        hashes = np.sort(np.concatenate([smallest, hashes]))
        smallest = np.concatenate(
            [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]][: size - 1]]
        )
    return smallest


def signature(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full text, ascending. Empty for null or empty text."""

    @F.arrow_udf("array<int>")
    def smallest_hashes(column: pa.Array) -> pa.Array:
        return pa.array(
            [_smallest_hashes(value.as_py() or b"", size) for value in column],
            pa.list_(pa.int32()),
        )

    return smallest_hashes(text.cast("binary"))


def signature_similarity(a: Column, b: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's smallest hashes present in both signatures.

    Returns a value from 0 to 1, and 1 if both signatures are empty.
    """
    sample = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.array_intersect(sample, F.array_intersect(a, b))
    return F.coalesce(F.try_divide(F.size(shared), F.size(sample)), F.lit(1.0))


def as_hex(hashes: Column) -> Column:
    """Encode a signature as a hexadecimal string, with eight digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                hashes, lambda value: F.lpad(F.hex(value + F.lit(1 << 31)), 8, "0")
            ),
            "",
        )
    )


def fingerprint_documents(
    documents: DataFrame,
    size: int = SIGNATURE_SIZE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return each row's id and ``signature``, without a shuffle.

    Identical texts, including those in duplicate rows, get identical signatures.
    """
    rows = texts(documents, id_column, text_column)
    return rows.select(
        F.col("id").alias(id_column), signature(F.col("text"), size).alias("signature")
    )
