"""KPIs for first response time, resolution time, and resolution and reopen rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    make_dt_interval,
    struct,
    try_divide,
)

from desklake.functions.time import timestamp_literal, period_start
from desklake.kpis import measures
from desklake.operators.fact import CLOCKS, minutes
from desklake.operators.percentiles import summarize_distribution


def _summarize_durations(
    fact: DataFrame,
    durations: Mapping[str, str],
    clocks: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute the count, mean, median and p90 per group, ``measure`` (a key of ``durations``) and clock."""
    duration_structs = [
        struct(
            lit(label).alias("measure"),
            lit(clock).alias("clock"),
            minutes(name, clock).alias("value"),
        )
        for label, name in durations.items()
        for clock in clocks
    ]
    unpivoted = fact.select(*by, inline(array(*duration_structs)))
    percentiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    summary = summarize_distribution(
        unpivoted, [*by, "measure", "clock"], "value", percentiles
    )
    return summary.withColumnRenamed("mean", "mean_minutes").drop("maximum")


def first_response(
    fact: DataFrame, clocks: Sequence[str] = CLOCKS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, median and exact p90 of first reply time in minutes, per clock."""
    return _summarize_durations(fact, {"reply": "reply"}, clocks, by).drop("measure")


def resolution_time(
    fact: DataFrame, clocks: Sequence[str] = CLOCKS, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize minutes to ``first`` resolution and to ``full`` resolution (after any reopens), per clock."""
    return _summarize_durations(
        fact, {"first": "first_resolution", "full": "resolution"}, clocks, by
    )


def reopen_rate(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ever-resolved tickets and those that were reopened, and compute the reopen rate."""
    return fact.groupBy(*by).agg(
        count_if(measures.was_resolved()).alias("eligible"),
        count_if(measures.is_reopened()).alias("reopened"),
        measures.reopen_rate(),
    )


def first_contact_resolution(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of resolved tickets with exactly one reply, at most one assignee and no reopens.

    Tickets with a null reply count are excluded. Those resolved without a reply are also counted as ``unanswered``.
    """
    counts = (
        fact.filter("is_resolved AND replies IS NOT NULL")
        .groupBy(*by)
        .agg(
            count("*").alias("resolved"),
            expr("count_if(replies < 1) AS unanswered"),
            expr(
                "count_if(replies = 1 AND zeroifnull(reopens) <= 0 AND zeroifnull(assignee_stations) <= 1)"
            ).alias("first_contact"),
        )
    )
    return counts.withColumn(
        "first_contact_rate", try_divide("first_contact", "resolved")
    )


def resolution_cohorts(
    fact: DataFrame, as_of: datetime, horizons: Sequence[int] = (1, 3, 7, 30)
) -> DataFrame:
    """Compute the share of tickets resolved within each horizon (in days), per creation month.

    Tickets count as ``observed`` only once the full horizon has elapsed, so recent tickets do not bias the share.
    """
    cohorts = fact.filter("created_at IS NOT NULL").groupBy(
        period_start("created_at", "month").alias("month_start")
    )
    horizon_counts = []
    for days in horizons:
        deadline = col("created_at") + make_dt_interval(lit(days))
        is_observed = deadline <= timestamp_literal(as_of)
        horizon_counts.append(
            struct(
                lit(days).alias("horizon_days"),
                count_if(is_observed).alias("observed"),
                count_if(is_observed & (col("resolved_at") <= deadline)).alias(
                    "resolved"
                ),
            )
        )
    summary = cohorts.agg(array(*horizon_counts).alias("horizons")).select(
        "month_start", inline("horizons")
    )
    return summary.withColumn("share", try_divide("resolved", "observed"))
