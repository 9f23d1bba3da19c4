"""Sparse vectors stored as ``map<int, double>`` columns, and conversion to and from MLlib vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_DENSE_CELLS = 1 << 21


def collect_vector(index: Column, value: Column) -> Column:
    """Aggregate the rows with a positive value into one vector, in index order."""
    entry = F.when(value > 0, F.struct(index, value))
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm."""
    return F.sqrt(
        F.aggregate(
            F.map_values(vector), F.lit(0.0), lambda acc, value: acc + value * value
        )
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product."""
    products = F.map_values(F.map_zip_with(left, right, lambda _, a, b: a * b))
    return F.aggregate(
        products, F.lit(0.0), lambda acc, product: F.coalesce(acc + product, acc)
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute cosine similarity: 0 if no non-zero entries overlap, null if either vector is all zeros."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def to_ml_vector(vector: Column | str, size: int) -> Column:
    """Convert to a sparse MLlib vector. A JSON round trip is the only way to build one without leaving the JVM."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.map_keys(vector).alias("indices"),
        F.map_values(vector).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]


def ml_indices(vector: Column | str) -> Column:
    """Return the indices of a sparse MLlib vector, in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def ml_values(vector: Column | str) -> Column:
    """Return the values of a sparse MLlib vector, in index order."""
    return F.unwrap_udt(vector)["values"]


def ml_norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a sparse MLlib vector."""
    return F.sqrt(
        F.aggregate(
            ml_values(vector), F.lit(0.0), lambda acc, value: acc + value * value
        )
    )


def dense_blocks(
    indices: pa.ListArray, weights: pa.ListArray, size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a batch of sparse vectors as ``(row slice, dense matrix)`` blocks of bounded size. Runs on executors."""
    rows_per_block = max(_DENSE_CELLS // max(size, 1), 1)
    for start in range(0, len(indices), rows_per_block):
        row_slice = slice(start, start + rows_per_block)
        lengths = indices[row_slice].value_lengths().to_numpy()
        block = np.zeros((len(lengths), size))
        block[
            np.repeat(np.arange(len(lengths)), lengths),
            indices[row_slice].flatten().to_numpy(),
        ] = weights[row_slice].flatten()
        yield row_slice, block
