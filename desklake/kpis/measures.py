"""Column expressions over the ticket fact table, shared by KPIs and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide

from desklake.operators.fact import minutes


def tickets() -> Column:
    """Return the ticket count."""
    return count("*").alias("tickets")


def mean_durations(clock: str = "calendar") -> list[Column]:
    """Return ``mean_reply`` and ``mean_resolution`` in minutes. Null durations are ignored, not treated as 0."""
    return [
        avg(minutes(name, clock)).alias(f"mean_{name}")
        for name in ("reply", "resolution")
    ]


def is_reopened() -> Column:
    """Return whether a ticket was reopened at least once."""
    return expr("reopens > 0")


def was_resolved() -> Column:
    """Return whether a ticket was resolved at least once and has a non-null reopen count."""
    return expr("reopens > 0 OR (is_resolved AND reopens IS NOT NULL)")


def reopen_rate() -> Column:
    """Return the share of ever-resolved tickets that were reopened, or null if no tickets are eligible."""
    return try_divide(count_if(is_reopened()), count_if(was_resolved())).alias(
        "reopen_rate"
    )


def share(partition_by: Sequence[str] = ()) -> Column:
    """Return each row's ``tickets`` as a share of its window partition's total. Expects aggregated rows."""
    return (
        col("tickets") / F.sum("tickets").over(Window.partitionBy(*partition_by))
    ).alias("share")
