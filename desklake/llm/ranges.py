"""Range partitioning helpers for processing rows in key order without sending them all to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, percentile_approx

from desklake.functions.search import bisect_right
from desklake.llm.corpus import get_shuffle_partitions
from desklake.sources.lookup import broadcast_if_small
from desklake.sources.scratch import materialize


def compute_range_bounds(df: DataFrame, key: Column, n_ranges: int) -> list[int]:
    """Return sorted bounds that split an integer key into at most ``n_ranges`` ranges with similar row counts.

    The bounds become literals in the query plan, so partitioning is deterministic across task retries.
    """
    if n_ranges < 2:
        return []
    quantiles = from_json(
        lit(str([step / n_ranges for step in range(1, n_ranges)])), "array<double>"
    )
    return sorted(
        set(
            df.agg(percentile_approx(key, quantiles, max(1000, 10 * n_ranges))).first()[
                0
            ]
            or []
        )
    )


def exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    """Return the running sum of a column over an ordered window, excluding the current row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)


def with_start_offset(
    df: DataFrame, size_col: str, group_col: str, sort_key: Column, tiebreak_col: str
) -> DataFrame:
    """Add ``start``, the per-group exclusive running sum of ``size_col`` ordered by ``sort_key``, ``tiebreak_col``.

    Each key range is summed independently, so even a large group is distributed across all tasks. ``df`` is
    scanned three times and should be materialized. ``group_col`` must not contain nulls.
    """
    bounds = compute_range_bounds(
        df, sort_key, 4 * get_shuffle_partitions(df.sparkSession)
    )
    bucketed_df = df.withColumn("range", bisect_right(sort_key, bounds))
    totals = bucketed_df.groupBy(group_col, "range").agg(F.sum(size_col).alias("total"))
    base_offsets = totals.select(
        group_col,
        "range",
        exclusive_running_sum(
            "total", Window.partitionBy(group_col).orderBy("range")
        ).alias("base"),
    )
    local_offset = exclusive_running_sum(
        size_col, Window.partitionBy(group_col, "range").orderBy(sort_key, tiebreak_col)
    )
    joined_df = bucketed_df.join(
        broadcast_if_small(materialize(base_offsets)), [group_col, "range"]
    )
    return joined_df.select(*df.columns, (col("base") + local_offset).alias("start"))
