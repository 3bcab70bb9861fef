"""Field profiling for raw records, without a predefined schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from desklake.functions.json import explode_leaves


def schema_profile(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute presence and non-null counts, and the earliest ``fetched_at``, per group and flattened ``path``.

    Arrays are not expanded, empty objects produce no path, and a null counts as present. ``records`` and
    ``column_count`` are group totals. Each task pre-aggregates its path counts before the shuffle.
    """
    leaves = explode_leaves(records.select(*by, "fetched_at", "record"), "record")
    profile = leaves.groupBy(*by, "path").agg(
        count("*").alias("present"),
        count_if("filled").alias("non_null"),
        F.min("fetched_at").alias("first_seen"),
        count_if("first").alias("counted_here"),
    )
    window = Window.partitionBy(*by)
    totals = {
        "records": F.sum("counted_here").over(window),
        "column_count": count("path").over(window),
    }
    return profile.withColumns(totals).filter("path IS NOT NULL").drop("counted_here")
