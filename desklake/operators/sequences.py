"""Ordered window functions that stay parallel under key skew.

A window sends all rows of a key to one task. :func:`apply_per_key` does that for non-skewed keys only. Hot
keys are range-partitioned into consecutive slices, each slice is windowed independently, and one summary
row per slice propagates state across slice boundaries. The result matches that of a standard window::

    def number_versions(versions, apply_window):
        return apply_window(versions, ["id"], ["updated_at"], earlier=sum_before(F.lit(1)))

    apply_per_key(versions, "id", number_versions)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from desklake.sources.scratch import materialize

HOT_KEY_SETTING = "spark.desklake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
MAX_LISTED_KEYS = 1_000
_SLICE = "_slice"

# Common signature of along_whole and along_sliced.
WindowApplier = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the rows preceding or following the current row."""

    value: Column
    # Builds the window expression from a value, partition keys and sort order. Excludes the current row.
    window: Callable[[Column, Sequence[str], Sequence[str]], Column]
    # Aggregates a whole slice, given a value and its row's sort key.
    summary: Callable[[Column, Column], Column]
    # Combines the result within a slice with the result over the other slices.
    combine: Callable[[Column, Column], Column]


def _window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return _window(keys, order).rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null for a key's first row."""
    return WindowMeasure(
        struct(*columns),
        lambda v, keys, order: lag(v).over(_window(keys, order)),
        max_by,
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct; null for a key's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda v, keys, order: lead(v).over(_window(keys, order)),
        min_by,
        coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows; 0 if there are none."""
    return WindowMeasure(
        value,
        lambda v, keys, order: coalesce(
            F.sum(v).over(_preceding_window(keys, order)), lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + offset,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows; null if there are none."""
    return WindowMeasure(
        value,
        lambda v, keys, order: F.max(v).over(_preceding_window(keys, order)),
        lambda v, _: F.max(v),
        greatest,
    )


def min_after(value: Column) -> WindowMeasure:
    """Return a measure for the minimum over all following rows; null if there are none."""
    # Spark evaluates unbounded following frames in quadratic time, so use a preceding frame in reverse order.
    return WindowMeasure(
        value,
        lambda v, keys, order: F.min(v).over(
            _preceding_window(keys, [desc(name) for name in order])
        ),
        lambda v, _: F.min(v),
        least,
    )


def along_whole(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, computed over each key's rows in ascending ``order``, which must be unique."""
    return rows.withColumns(
        {name: m.window(m.value, keys, order) for name, m in measures.items()}
    )


def along_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Compute the same result as :func:`along_whole`, range-partitioning each key's rows across tasks."""
    # Range boundaries are sampled, so materialize the slices to keep both downstream plans consistent.
    partitioned = rows.repartitionByRange(*keys, *order)
    sliced = materialize(
        partitioned.withColumn(
            _SLICE, struct(*keys, spark_partition_id().alias("_part"))
        )
    )
    summaries = sliced.groupBy(*keys, _SLICE).agg(
        *[
            m.summary(m.value, struct(*order)).alias(name)
            for name, m in measures.items()
        ]
    )
    boundary_state = summaries.select(
        _SLICE,
        *[
            m.window(col(name), keys, [_SLICE]).alias(f"_{name}")
            for name, m in measures.items()
        ],
    )
    return (
        along_whole(sliced, [_SLICE], order, **measures)
        .join(boundary_state, _SLICE)
        .withColumns(
            {
                name: m.combine(col(name), col(f"_{name}"))
                for name, m in measures.items()
            }
        )
        .select(*rows.columns, *measures)
    )


def build_hot_key_filter(rows: DataFrame, key: str) -> Column | None:
    """Build a predicate for non-null keys with too many rows for one task, or ``None`` if there are none.

    The threshold is the session setting ``spark.desklake.hotKeyRows``. If more than ``MAX_LISTED_KEYS`` keys
    are hot, the predicate matches every row.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    hot_keys = [
        row[0]
        for row in key_counts.filter(col("count") > threshold).take(MAX_LISTED_KEYS + 1)
    ]
    if len(hot_keys) > MAX_LISTED_KEYS:
        return lit(True)
    return col(key).isNotNull() & col(key).isin(hot_keys) if hot_keys else None


def apply_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, WindowApplier], DataFrame],
) -> DataFrame:
    """Run ``transform(rows, apply_window)`` with skew handling. It must process each key independently.

    Non-skewed keys are shuffled once, regardless of later windows and aggregations by key. A hot key is
    never forced into one partition. Detecting hot keys takes an extra scan of the key column, so ``rows``
    should be materialized.
    """
    is_hot_key = build_hot_key_filter(rows, key)
    if is_hot_key is None:
        return transform(rows.repartition(key), along_whole)
    non_skewed_result = transform(
        rows.filter(~is_hot_key).repartition(key), along_whole
    )
    return non_skewed_result.unionByName(
        transform(rows.filter(is_hot_key), along_sliced)
    )


def with_global_measures(
    rows: DataFrame, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add measures computed over a single global window. ``rows`` should be materialized."""
    keyed = rows.withColumn("_all", lit(0))
    return apply_per_key(
        keyed,
        "_all",
        lambda df, apply_window: apply_window(df, ["_all"], order, **measures),
    ).drop("_all")
