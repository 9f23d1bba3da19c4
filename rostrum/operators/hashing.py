"""Locality-sensitive hashes of profiles: MinHash for word sets, random projections for weights."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rostrum.functions.vectors import dense_blocks

MINHASH_VALUES = 100
PROJECTIONS = 300
BUCKET_LENGTH = 5.0


def minhash_signature(n_hashes: int = MINHASH_VALUES, seed: int = 0) -> Column:
    """Aggregate a profile's ``term_id`` rows into a MinHash signature.

    Two signatures agree at a position with a probability equal to the Jaccard similarity of the sets.
    """
    min_exprs = (
        f"min(if(term_id IS NULL, NULL, xxhash64(term_id, {seed:d}, {i})))"
        for i in range(n_hashes)
    )
    return F.expr(f"array({', '.join(min_exprs)})")


def band_width(
    similarity: float, n_hashes: int = MINHASH_VALUES, max_miss_rate: float = 1e-6
) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``.

    Returns 0 if the signature is too short to achieve that rate; zero-width bands match everything.
    """
    widths = range(1, n_hashes + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (n_hashes // width) <= max_miss_rate
        ),
        default=0,
    )


def bands(
    signature: Column | str, width: int, n_hashes: int = MINHASH_VALUES
) -> Column:
    """Split a signature into bands of ``width`` values and hash each band."""
    band_ids = F.sequence(F.lit(0), F.lit(n_hashes // width - 1 if width else 0))
    return F.transform(
        band_ids, lambda band: F.xxhash64(F.slice(signature, band * width + 1, width))
    )


def projection_buckets(
    vector: Column | str,
    n_features: int,
    n_projections: int = PROJECTIONS,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = 0,
) -> Column:
    """Project a vector of size ``n_features`` onto random unit vectors and bin each result by ``bucket_length``."""

    @F.arrow_udf("array<bigint>")
    def project(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        directions = np.random.default_rng(seed).standard_normal(
            (n_features, n_projections)
        )
        directions /= np.linalg.norm(directions, axis=0)
        for batch in batches:
            projected = np.vstack(
                [block @ directions for _, block in dense_blocks(*batch, n_features)]
            )
            buckets = np.floor(projected / bucket_length).astype(np.int64).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(0, len(buckets) + 1, n_projections), buckets
            )

    return project(F.map_keys(vector), F.map_values(vector))
