"""Bucket values into contiguous integer ranges without a join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def constant_array(values: Sequence[int]) -> Column:
    """Build a ``bigint`` array that is sent to the JVM in one call and constant-folded."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def bucket_index(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` (sorted ascending) that are at most ``value``, using binary search."""
    bounds_col = constant_array(bounds)
    steps = lit(
        [2**power for power in reversed(range(max(len(bounds).bit_length(), 1)))]
    )

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return acc + when(
                get(bounds_col, acc + step - 1) <= target, step
            ).otherwise(0)

        return aggregate(steps, lit(0), advance)

    # Wrap the value in an array so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]
