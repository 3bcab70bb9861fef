"""SLA KPIs: compliance, breaches and deadlines for reply and resolution targets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from desklake.functions.time import (
    MICROS_PER_MINUTE,
    age_minutes,
    from_micros,
    timestamp_literal,
    to_micros,
)
from desklake.operators.fact import CLOCKS, minutes
from desklake.operators.opening_hours import OpeningHours

# Default targets, in minutes, for priorities missing from the policy.
FALLBACK_TARGETS = {"reply": 480, "resolution": 8640}
METRICS = tuple(FALLBACK_TARGETS)


def target(metric: str) -> Column:
    """Return the target column added by :func:`with_targets` for ``reply`` or ``resolution``."""
    return col(f"{metric}_target")


def with_targets(
    fact: DataFrame, policy: DataFrame, fallback: Mapping[str, int] = FALLBACK_TARGETS
) -> DataFrame:
    """Add SLA targets to each ticket. The policy has one row per priority, so Spark auto-broadcasts it."""
    targets = {
        f"{metric}_target": coalesce(target(metric), lit(fallback[metric]))
        for metric in METRICS
    }
    return fact.join(policy, "priority", "left").withColumns(targets)


def elapsed_minutes(metric: str, age: Column, clock: str = "calendar") -> Column:
    """Return the minutes counted against a target: the measured duration, or the age of a pending ticket.

    Age is in calendar time, so the business clock uses only measured durations.
    """
    if clock != "calendar":
        return minutes(metric, clock).cast("bigint")
    return coalesce(
        minutes(metric, clock), when(expr("has_metrics AND NOT is_resolved"), age)
    )


def is_met(metric: str, clock: str = "calendar") -> Column:
    """Return whether the measured duration is within the target, or null if it is missing."""
    return minutes(metric, clock) <= target(metric)


def is_breached(metric: str, age: Column, clock: str = "calendar") -> Column:
    """Return whether :func:`elapsed_minutes` exceeds the target, or null if the elapsed time is unknown."""
    return elapsed_minutes(metric, age, clock) > target(metric)


def outcome(metric: str, age: Column, clock: str = "calendar") -> Column:
    """Classify a ticket as ``met``, ``breached``, ``pending`` (time remains) or ``unknown`` (missing metrics)."""
    return (
        when(is_met(metric, clock), "met")
        .when(is_breached(metric, age, clock), "breached")
        .when(expr("has_metrics AND NOT is_resolved"), "pending")
        .otherwise("unknown")
    )


def compliance(met_col: str, breached_col: str) -> Column:
    """Return the compliance rate, ``met / (met + breached)``, or null if both counts are zero."""
    return try_divide(met_col, col(met_col) + col(breached_col))


def sla_compliance(
    fact: DataFrame,
    policy: DataFrame,
    as_of: datetime,
    clocks: Sequence[str] = CLOCKS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count tickets by :func:`outcome` and compute the compliance rate per ``metric`` and ``clock``."""
    age = age_minutes("created_at", as_of)
    outcome_cols = {
        (metric, clock): f"{metric}_{clock}_outcome"
        for metric in METRICS
        for clock in clocks
    }
    # Pre-aggregate by outcome combination so that only a few rows are exploded.
    outcome_counts = (
        with_targets(fact, policy)
        .groupBy(
            *by,
            *[
                outcome(metric, age, clock).alias(name)
                for (metric, clock), name in outcome_cols.items()
            ],
        )
        .count()
    )
    outcome_structs = [
        struct(
            lit(metric).alias("metric"),
            lit(clock).alias("clock"),
            col(name).alias("outcome"),
        )
        for (metric, clock), name in outcome_cols.items()
    ]
    count_exprs = [
        expr(f"sum(IF(outcome = '{name}', count, 0))").alias(name)
        for name in ("met", "breached", "pending", "unknown")
    ]
    grouped = outcome_counts.select(
        *by, "count", inline(array(*outcome_structs))
    ).groupBy(*by, "metric", "clock")
    return grouped.agg(*count_exprs).withColumn(
        "compliance", compliance("met", "breached")
    )


def _explode_metrics(
    states: DataFrame, policy: DataFrame, age: Column, clock: str = "calendar"
) -> DataFrame:
    """Explode ticket states by ``metric``, adding ``target_minutes``, ``actual_minutes`` and ``outcome``."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            target(metric).alias("target_minutes"),
            elapsed_minutes(metric, age, clock).alias("actual_minutes"),
            outcome(metric, age, clock).alias("outcome"),
        )
        for metric in METRICS
    ]
    return with_targets(states, policy).select("*", inline(array(*metric_structs)))


def find_breaches(
    states: DataFrame, policy: DataFrame, age: Column, clock: str = "calendar"
) -> DataFrame:
    """Return one row per ticket state and breached ``metric``, with ``target_minutes`` and ``actual_minutes``."""
    return _explode_metrics(states, policy, age, clock).filter("outcome = 'breached'")


def time_to_breach(fact: DataFrame, policy: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``minutes_left`` for each open ticket and ``metric`` whose target can still be met."""
    ticket_metrics = _explode_metrics(fact, policy, age_minutes("created_at", as_of))
    return ticket_metrics.filter(
        "outcome = 'pending' AND actual_minutes IS NOT NULL"
    ).selectExpr(
        "ticket_id",
        "metric",
        "group_id",
        "assignee_id",
        "target_minutes",
        "target_minutes - actual_minutes AS minutes_left",
    )


def worst_breaches(
    fact: DataFrame,
    policy: DataFrame,
    as_of: datetime,
    clock: str = "calendar",
    limit: int = 500,
) -> DataFrame:
    """Return the top ``limit`` breaches by ``minutes_over``, ranked from 1."""
    breaches = find_breaches(
        fact, policy, age_minutes("created_at", as_of), clock
    ).selectExpr(
        "ticket_id",
        "metric",
        "priority",
        "target_minutes",
        "actual_minutes",
        "actual_minutes - target_minutes AS minutes_over",
    )
    sort_keys = [desc("minutes_over"), "ticket_id", "metric"]
    top_breaches = breaches.orderBy(*sort_keys).limit(limit)
    return top_breaches.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"), "*"
    )


def rolling_reply_compliance(
    fact: DataFrame, policy: DataFrame, days: int = 28, by: Sequence[str] = ()
) -> DataFrame:
    """Compute reply compliance over a trailing window of ``days``, for each creation date with answered tickets."""
    answered = with_targets(fact, policy).filter(
        col("created_at").isNotNull() & minutes("reply").isNotNull()
    )
    daily_counts = answered.groupBy(
        *by, to_date("created_at").alias("report_date")
    ).agg(count("*").alias("measured"), count_if(is_met("reply")).alias("met"))
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy(unix_date("report_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_counts = daily_counts.withColumns(
        {name: F.sum(name).over(trailing_window) for name in ("measured", "met")}
    )
    return rolling_counts.withColumn("compliance", col("met") / col("measured"))


def business_deadlines(
    fact: DataFrame, policy: DataFrame, hours: OpeningHours, as_of: datetime
) -> DataFrame:
    """Compute the business-hours age and ``deadline`` for each open ticket and outstanding target.

    The deadline can fall exactly on a closing time, and is null if it is past the end of the calendar.
    """
    open_tickets = with_targets(
        fact.filter("has_metrics AND NOT is_resolved AND created_at IS NOT NULL"),
        policy,
    )
    stack_args = ", ".join(
        f"'{metric}', {metric}_target, {metric}_business" for metric in METRICS
    )
    targets = open_tickets.select(
        "ticket_id",
        "created_at",
        to_micros("created_at").alias("created"),
        expr(f"stack({len(METRICS)}, {stack_args})").alias(
            "metric", "target_minutes", "measured"
        ),
    )
    pending = targets.filter("measured IS NULL").withColumn(
        "started", hours.reading(col("created"))
    )
    due = col("started") + col("target_minutes").cast("bigint") * MICROS_PER_MINUTE
    timings = pending.withColumns(
        {
            "due": due,
            "passed": hours.reading(to_micros(timestamp_literal(as_of)))
            - col("started"),
        }
    )
    age = expr(f"greatest(passed, 0) DIV {MICROS_PER_MINUTE}")
    deadline = when(col("target_minutes") > 0, from_micros(hours.moment_of(col("due"))))
    return timings.select(
        "ticket_id",
        "metric",
        "target_minutes",
        age.alias("business_age"),
        (age > col("target_minutes")).alias("breached"),
        deadline.otherwise(col("created_at")).alias("deadline"),
    )
