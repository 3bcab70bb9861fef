"""Lookups in a small sorted array, embedded in the query plan as a literal to avoid a join."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def bisect_right(key: Column, bounds: Sequence[int]) -> Column:
    """Count the bounds less than or equal to ``key`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_array = long_array(bounds)
    steps = long_array(
        1 << bit for bit in reversed(range(len(bounds).bit_length()))
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) <= key, low + step
        ).otherwise(low),
    )
