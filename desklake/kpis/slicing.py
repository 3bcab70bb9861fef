"""Filters and drill-downs for interactive dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    bit_count,
    col,
    count_if,
    get,
    grouping_id,
    lit,
)

from desklake.functions.time import timestamp_literal
from desklake.kpis import measures


def slice_tickets(
    fact: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    tags: Sequence[str] | None = None,
    **column_filters: Sequence,
) -> DataFrame:
    """Filter to tickets created in ``[start, end)`` that have any of the ``tags`` and match every column filter.

    ``column_filters`` maps column names to allowed values. The result keeps the fact table's schema and grain,
    so any KPI can be computed on it.
    """
    if start is not None:
        fact = fact.filter(col("created_at") >= timestamp_literal(start))
    if end is not None:
        fact = fact.filter(col("created_at") < timestamp_literal(end))
    if tags is not None:
        fact = fact.filter(
            arrays_overlap("tags", lit(list(tags)).cast("array<string>"))
        )
    for column, values in column_filters.items():
        fact = fact.filter(col(column).isin(list(values)))
    return fact


def drilldown(
    fact: DataFrame, levels: Mapping[str, str], clock: str = "calendar"
) -> DataFrame:
    """Roll up ticket volume and mean durations to each hierarchy level and a grand total.

    ``levels`` maps level names to columns, from coarsest to finest. The ``level`` column distinguishes
    subtotal rows from null dimension values.
    """
    columns = list(levels.values())
    names_bottom_up = lit([*reversed(levels), "total"])
    rollup_df = fact.rollup(*columns).agg(
        get(names_bottom_up, bit_count(grouping_id())).alias("level"),
        measures.tickets(),
        count_if(~col("is_resolved")).alias("open_tickets"),
        *measures.mean_durations(clock),
    )
    return rollup_df.select(
        "level", *columns, "tickets", "open_tickets", "mean_reply", "mean_resolution"
    )
