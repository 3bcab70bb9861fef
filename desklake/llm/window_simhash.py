"""Compute the SimHash of every sliding window of words using only SQL expressions.

Windows have a stride of one word and depend only on their own words, so identical sequences have the same
fingerprint at any position. A window's 64 counters are stored as *bit planes*: bit ``b`` of plane ``p`` is bit
``p`` of the counter for bit ``b``. Adding a word or computing all majority bits then takes a few bitwise operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, transform, xxhash64


def _carry_expr(lower: str, digits: tuple[str, str]) -> str:
    a, b = digits
    return f"({a} & {b} | {lower} & ({a} | {b}))"


def _plus(planes: Sequence[str], word_hash: str) -> list[str]:
    sum_exprs, carry = [], word_hash
    for plane in planes:
        sum_exprs.append(f"({plane} ^ {carry})")
        carry = f"({plane} & {carry})"
    return [*sum_exprs, carry]


def _exceeds_limit_expr(planes: Sequence[str], limit: str) -> str:
    """Build a bitmask expression for the counters above ``limit``, which overflow when its complement is added."""
    complement = [
        f"shiftright(shiftleft(~{limit}, {63 - p}), 63)" for p in range(len(planes))
    ]
    return reduce(_carry_expr, zip(planes, complement), "0L")


def with_window_fingerprints(
    df: DataFrame, words: Column, window_sizes: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per window, with its size (``shape``), offset (``at``) and ``fingerprint``.

    Sizes and offsets are in words. A row shorter than the window size still produces one window.
    """
    hashed = df.withColumn("hashes", transform(words, lambda word: xxhash64(word)))
    exploded = hashed.withColumn("shape", explode(lit(list(window_sizes))))
    windows = exploded.selectExpr(
        "*", "explode(sequence(0, greatest(size(hashes) - shape, 0))) AS at"
    ).selectExpr(
        "*",
        "bigint(shiftright(least(shape, size(hashes)), 1)) AS half",
        *[
            f"coalesce(get(hashes, IF({k} < shape, at + {k}, -1)), 0L) AS vote{k}"
            for k in range(max(window_sizes))
        ],
    )
    plane_columns: list[str] = []
    for k in range(max(window_sizes)):
        sum_exprs = _plus(plane_columns, f"vote{k}")[: (k + 1).bit_length()]
        planes = {f"sum{k}_{p}": expr(plane) for p, plane in enumerate(sum_exprs)}
        windows = windows.withColumns(planes)
        plane_columns = list(planes)
    # Keep this non-nullable, or a downstream join would infer a null filter that evaluates it a second time.
    fingerprint = (
        f"coalesce({_exceeds_limit_expr(plane_columns, 'half')}, 0L) AS fingerprint"
    )
    return windows.selectExpr(*df.columns, "shape", "at", fingerprint)
