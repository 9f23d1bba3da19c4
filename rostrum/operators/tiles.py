"""Pairwise comparison of the profiles in each bucket, in tiles of bounded size.

Each bucket is split into blocks, and each pair of blocks forms a tile, computed as one matrix multiplication
inside a task. Only the pairs selected by the comparison function become Spark rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.numbers import RANK_DECIMALS
from rostrum.operators.joins import join_lookup
from rostrum.session import TILE_ROWS, get_setting

_VECTOR_COLUMNS = ["_ids", "_weights"]
_ROW_BATCH_SIZE = 32


class Block:
    """The profiles on one side of a tile, in key order."""

    def __init__(
        self, table: pa.Table, row_indices: np.ndarray, common_terms: np.ndarray
    ):
        """Build a dense ``matrix`` over ``common_terms``, summing the other squared weights into ``rest_squares``.

        The vectors at ``row_indices`` are read from the table in batches, so the matrix is their only full copy.
        """
        self.rows = table.drop_columns(_VECTOR_COLUMNS).take(row_indices)
        self.matrix = np.zeros((len(row_indices), len(common_terms)))
        self.sizes = np.zeros(len(row_indices), np.int64)
        self.squares, self.rest_squares = np.zeros((2, len(row_indices)))
        term_to_column = np.full(common_terms.max(initial=-1) + 2, -1)
        term_to_column[common_terms] = np.arange(len(common_terms))
        for positions, ids, weights in _iter_vector_batches(table, row_indices):
            profile = ids.value_parent_indices().to_numpy()
            column = term_to_column.take(ids.flatten(), mode="clip")
            weight = weights.flatten().to_numpy().astype(np.float64)
            is_common = column >= 0
            self.matrix[positions[profile[is_common]], column[is_common]] = weight[
                is_common
            ]
            self.sizes[positions] = np.bincount(profile, minlength=len(positions))
            self.squares[positions] = np.bincount(profile, weight**2, len(positions))
            self.rest_squares[positions] = np.bincount(
                profile, weight**2 * ~is_common, len(positions)
            )

    def __getitem__(self, column: str) -> np.ndarray:
        """Return a column as a NumPy array. A column of equal-length lists becomes a matrix."""
        values = self.rows[column]
        if pa.types.is_list(values.type):
            return pc.list_flatten(values).to_numpy().reshape(len(values), -1)
        return values.to_numpy()


class Tile:
    """A ``left`` and a ``right`` block to compare pairwise.

    ``order[i, j]`` is negative if left profile ``i`` sorts before right profile ``j``, and 0 if they are
    the same profile.
    """

    def __init__(self, rows: pa.Table, keys: Sequence[str]):
        key_order = pc.sort_indices(
            rows, [(key, "ascending") for key in keys], null_placement="at_start"
        ).to_numpy()
        left, right = (
            np.flatnonzero(rows[side].to_numpy()[key_order])
            for side in ("_left", "_right")
        )
        sides = key_order[left], key_order[right]
        common_terms = np.intersect1d(
            *(_distinct_term_ids(rows, side) for side in sides)
        )
        self.left, self.right = (Block(rows, side, common_terms) for side in sides)
        self.order = np.subtract.outer(left, right, dtype=np.int32)
        self._places = left, right

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right row indices of all pairs, excluding self-pairs and mirrored duplicates."""
        left, right = self._places
        return np.nonzero(
            (self.order < 0) | ~np.outer(np.isin(left, right), np.isin(right, left))
        )

    def pair_order(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return sort keys that order pairs by their lower and then their higher profile key, regardless of side."""
        left, right = self._places
        return np.minimum(left[i], right[j]) * (len(left) + len(right)) + np.maximum(
            left[i], right[j]
        )

    def equal(self, column: str) -> np.ndarray:
        """Return a boolean mask of the left-right pairs that have the same value in ``column``."""
        codes = np.unique(
            np.append(self.left[column], self.right[column]), return_inverse=True
        )[1]
        return codes[: len(self.order), None] == codes[len(self.order) :]

    def dots(self) -> np.ndarray:
        """Return the dot product of each left-right pair."""
        return self.left.matrix @ self.right.matrix.T

    def cosines(self) -> np.ndarray:
        """Return the cosine similarity of each left-right pair, or NaN where either vector is zero."""
        with np.errstate(invalid="ignore"):
            return self.dots() / np.sqrt(
                np.outer(self.left.squares, self.right.squares)
            )

    def shared_terms(self) -> np.ndarray:
        """Return the number of terms shared by each left-right pair."""
        left, right = (
            (side.matrix > 0).astype(np.float32) for side in (self.left, self.right)
        )
        return (left @ right.T).astype(np.int32)


def _iter_vector_batches(
    table: pa.Table, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.ListArray, pa.ListArray]]:
    """Yield the selected rows in batches of (positions in ``row_indices``, term ids, weights)."""
    positions, start = np.full(table.num_rows, -1), 0
    positions[row_indices] = np.arange(len(row_indices))
    for batch in table.select(_VECTOR_COLUMNS).to_batches(_ROW_BATCH_SIZE):
        batch_positions = positions[start : start + batch.num_rows]
        start = start + batch.num_rows
        if (batch_positions >= 0).any():
            yield batch_positions[batch_positions >= 0], *batch.take(
                np.flatnonzero(batch_positions >= 0)
            ).columns


def _distinct_term_ids(table: pa.Table, row_indices: np.ndarray) -> np.ndarray:
    """Return the distinct term ids in the rows at ``row_indices``."""
    return reduce(
        np.union1d,
        (
            ids.flatten().unique()
            for _, ids, _ in _iter_vector_batches(table, row_indices)
        ),
        np.empty(0, np.int32),
    )


def round_array_for_ranking(scores: np.ndarray) -> np.ndarray:
    """Compute the same sort key as ``round_for_ranking`` for a NumPy array, so that tiles and Spark agree on ties."""
    return np.rint(scores * 10.0**RANK_DECIMALS)


# A comparison returns the left and right row indices of the selected pairs, followed by one array per measure.
Comparison = Callable[[Tile], Sequence[np.ndarray]]


def compare_in_tiles(
    profiles: DataFrame,
    bucket_keys: Sequence[str],
    keys: Sequence[str],
    compare_fn: Comparison,
    measures: Mapping[str, str],
    left: str | None = None,
    right: str = "true",
) -> DataFrame:
    """Compare each profile matching the SQL condition ``left`` once with each one matching ``right`` in its bucket.

    Without ``left``, pairs are unordered: each pair of blocks is compared once, and side ``a`` sorts first.

    ``profiles`` is read twice and must have a ``vector`` column. The result contains the ``bucket_keys``, the
    ``keys`` of both sides suffixed with ``_a`` and ``_b``, and the ``measures``, given as a mapping of column names
    to SQL types. NaN measures become null.
    """
    gridded = _with_grid(
        profiles.withColumns(
            {"_left": F.expr(left or "true"), "_right": F.expr(right)}
        ),
        bucket_keys,
    )
    tiled = (
        (_place_in_rectangle if left else _place_in_triangle)(
            gridded, F.xxhash64(*bucket_keys, *keys)
        )
        .withColumns({"_ids": F.map_keys("vector"), "_weights": F.map_values("vector")})
        .drop("vector", "_rows", "_down", "_across")
    )

    def compare_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows, keys)
        i, j, *values = compare_fn(tile)
        combined = pa.concat_tables([tile.left.rows, tile.right.rows])
        pair_indices = np.array([i, j + tile.left.rows.num_rows])
        a, b = (
            pair_indices
            if left
            else np.where(tile.order[i, j] < 0, pair_indices, pair_indices[::-1])
        )
        return pa.table(
            {column: combined[column].take(a) for column in bucket_keys}
            | {f"{key}_a": combined[key].take(a) for key in keys}
            | {f"{key}_b": combined[key].take(b) for key in keys}
            | {
                name: pa.array(value, from_pandas=True)
                for name, value in zip(measures, values, strict=True)
            }
        )

    types = dict(profiles.dtypes)
    fields = {column: types[column] for column in bucket_keys}
    fields |= {
        f"{key}{side}": types[key] for side in ("_a", "_b") for key in keys
    } | dict(measures)
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    return tiled.groupBy(*bucket_keys, "_tile").applyInArrow(compare_tile, schema)


def _with_grid(profiles: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Add the tile grid dimensions of each profile's bucket, and drop buckets that contain no pairs."""
    tile_rows = get_setting(profiles.sparkSession, TILE_ROWS)
    grids = profiles.groupBy(*bucket_keys).agg(
        F.count("*").alias("_rows"),
        F.ceil(F.count_if("_left") / tile_rows).alias("_down"),
        F.ceil(F.count_if("_right") / tile_rows).alias("_across"),
    )
    has_pairs = "_rows > 1 AND _down > 0 AND _across > 0"
    if bucket_keys:
        return join_lookup(profiles, grids.where(has_pairs), bucket_keys, "_rows")
    global_grid = {
        name: F.lit(value).cast("long")
        for name, value in grids.first().asDict().items()
    }
    return profiles.withColumns(global_grid).where(has_pairs)


def _place_in_rectangle(profiles: DataFrame, lot: Column) -> DataFrame:
    """Replicate each left profile to one grid row and each right profile to one column, chosen by the hash ``lot``."""
    num_rows = F.col("_down")
    num_cols = F.col("_across")
    tile = F.col("_tile")
    row = F.pmod(lot, num_rows)
    column = F.pmod(lot, num_cols)
    row_tiles = F.when(
        F.col("_left"), F.sequence(row * num_cols, (row + 1) * num_cols - 1)
    )
    column_tiles = F.when(
        F.col("_right"), F.sequence(column, num_rows * num_cols - 1, num_cols)
    )
    tiles = F.coalesce(F.array_union(row_tiles, column_tiles), row_tiles, column_tiles)
    side_flags = {
        "_left": F.col("_left") & (tile - tile % num_cols == row * num_cols),
        "_right": F.col("_right") & (tile % num_cols == column),
    }
    return profiles.withColumn("_tile", F.explode(tiles)).withColumns(side_flags)


def _place_in_triangle(profiles: DataFrame, lot: Column) -> DataFrame:
    """Replicate each profile to one tile per block in its bucket. The lower-numbered block is a tile's left side."""
    num_blocks = F.col("_across")
    other_block = F.col("_other")
    block = F.pmod(lot, num_blocks)
    return (
        profiles.withColumn("_other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "_tile",
            F.least(block, other_block) * num_blocks + F.greatest(block, other_block),
        )
        .withColumns({"_left": block <= other_block, "_right": block >= other_block})
        .drop("_other")
    )
