"""Exact percentiles of integer values, without holding any group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, floor, try_divide, when


def summarize_distribution(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``measured``, ``mean``, ``maximum`` and the named percentiles of each group's non-null values.

    A percentile ``q`` is interpolated linearly at position ``q * (n - 1)``. Each ``count_conditions`` entry
    adds a column counting the matching rows. Groups with only nulls are kept, with ``measured`` set to 0.

    Rows are first aggregated into a histogram in parallel. Only the histogram is sorted, and its size
    depends on the range of the values rather than the row count.
    """
    count_conditions = count_conditions or {}
    histogram = df.groupBy(*by, col(value_col).alias("_value")).agg(
        count(value_col).alias("_rows"),
        *[count_if(cond).alias(name) for name, cond in count_conditions.items()],
    )
    window = Window.partitionBy(*by).orderBy("_value")
    cumulative_histogram = histogram.withColumns(
        {
            "_through": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_all": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def interpolate_percentile(q: float) -> Column:
        position = (col("_all") - 1) * q
        lower, upper = (
            F.min(when(col("_through") > index, col("_value"))).cast("double")
            for index in (floor(position), ceil(position))
        )
        return lower + F.max(position - floor(position)) * (upper - lower)

    return cumulative_histogram.groupBy(*by).agg(
        F.sum("_rows").alias("measured"),
        try_divide(
            F.sum(col("_value").cast("double") * col("_rows")), F.sum("_rows")
        ).alias("mean"),
        F.max("_value").alias("maximum"),
        *[interpolate_percentile(q).alias(name) for name, q in percentiles.items()],
        *[F.sum(name).alias(name) for name in count_conditions],
    )
