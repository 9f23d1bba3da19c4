"""Array literals and binary search expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[float], element_type: str = "long") -> Column:
    """Build a constant array, passed to Spark as a single JSON string regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def find_interval_index(starts: Sequence[int], position: Column) -> Column:
    """Binary search the ascending ``starts`` for the index of the last value less than or equal to ``position``."""
    starts_array = array_literal(starts)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, index + step) <= position, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
