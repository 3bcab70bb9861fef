"""Ticket volume and backlog KPIs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    posexplode,
    weekday,
    when,
    zeroifnull,
)

from desklake.functions.time import (
    MINUTES_PER_DAY,
    age_minutes,
    last_period,
    period_start,
    periods_between,
)
from desklake.kpis import measures
from desklake.sources.scratch import materialize

AGE_BUCKET_EDGES = (0, 1, 3, 7, 30)


def ticket_flow(
    fact: DataFrame, grain: str, by: Sequence[str] = (), **created_conditions: Column
) -> DataFrame:
    """Compute ``created``, ``resolved`` and ``backlog_change`` for each ``period`` with at least one event.

    Each extra keyword argument adds a count of the period's new tickets that match its condition. A ticket
    enters the backlog only if it is still open at the end of its creation period, so one resolved before it
    was created never does. Events without a date go to a null period, so that no group is dropped.
    """
    created_period = period_start("created_at", grain)
    resolved_period = period_start("resolved_at", grain)
    ticket_periods = fact.select(
        *by,
        array(created_period, resolved_period).alias("_periods"),
        (
            created_period.isNotNull()
            & (resolved_period.isNull() | (resolved_period > created_period))
        ).alias("_waits"),
        *[condition.alias(name) for name, condition in created_conditions.items()],
    )
    events = ticket_periods.select(
        "*", posexplode("_periods").alias("_event", "period")
    )
    is_creation = col("_event") == 0
    return events.groupBy("period", *by).agg(
        count_if(is_creation).alias("created"),
        count_if(~is_creation).alias("resolved"),
        F.sum(when(~col("_waits"), 0).when(is_creation, 1).otherwise(-1)).alias(
            "backlog_change"
        ),
        *[count_if(is_creation & col(name)).alias(name) for name in created_conditions],
    )


def fill_missing_periods(
    counts: DataFrame, by: Sequence[str], as_of: datetime, grain: str
) -> DataFrame:
    """Return one row per group and period from the first ticket creation to ``as_of``, zero-filling gaps.

    ``counts`` must contain ``period``, the ``by`` columns and count columns, including ``created``.
    """
    counts = materialize(counts)
    count_cols = [name for name in counts.columns if name not in ("period", *by)]
    first_period = counts.filter("created > 0").agg(F.min("period")).scalar()
    calendar = explode(periods_between(col("_first"), last_period(as_of, grain), grain))
    groups = counts.select(*by).distinct().withColumn("_first", first_period)
    date_spine = groups.select(
        *by, calendar.alias("period"), lit(True).alias("_wanted")
    )
    filled = (
        date_spine.unionByName(counts, allowMissingColumns=True)
        .groupBy("period", *by)
        .agg(
            F.max("_wanted").alias("_wanted"),
            *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
        )
    )
    return filled.filter("_wanted").drop("_wanted")


def closing_backlog(by: Sequence[str]) -> Column:
    """Return the running sum of ``backlog_change``. Expects one row per group and period."""
    return (
        F.sum("backlog_change")
        .over(Window.partitionBy(*by).orderBy("period"))
        .alias("backlog")
    )


def ticket_volume(
    fact: DataFrame, grain: str = "week", by: Sequence[str] = ()
) -> DataFrame:
    """Count tickets ``created`` and ``resolved`` per ``period``, and the new tickets that are ``still_open``."""
    flow = ticket_flow(fact, grain, by, still_open=~col("is_resolved"))
    return flow.filter("period IS NOT NULL").drop("backlog_change")


def backlog_trend(
    fact: DataFrame, as_of: datetime, grain: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Count open tickets at the end of every ``period``, including periods with no activity.

    The fact table stores one resolution per ticket, so a reopened ticket counts as open for its entire lifetime.
    """
    flow = ticket_flow(fact.filter("created_at IS NOT NULL"), grain, by)
    return fill_missing_periods(flow, by, as_of, grain).select(
        "period", *by, closing_backlog(by)
    )


def age_buckets(
    age: Column, edges: Sequence[int] = AGE_BUCKET_EDGES
) -> dict[str, Column]:
    """Map labels such as ``1-3`` or ``30+`` to predicates on ``age`` in minutes, given ascending ``edges`` in days."""
    buckets = {
        f"{low}-{high}": (age >= low * MINUTES_PER_DAY) & (age < high * MINUTES_PER_DAY)
        for low, high in zip(edges, edges[1:])
    }
    return {**buckets, f"{edges[-1]}+": age >= edges[-1] * MINUTES_PER_DAY}


def backlog_aging(
    fact: DataFrame,
    as_of: datetime,
    edges: Sequence[int] = AGE_BUCKET_EDGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the open ticket count and maximum age per age ``bucket``. Null ages go to ``unknown``."""
    open_tickets = fact.filter("NOT is_resolved").withColumn(
        "age", age_minutes("created_at", as_of)
    )
    labels = [
        when(condition, label)
        for label, condition in age_buckets(col("age"), edges).items()
    ]
    return open_tickets.groupBy(
        *by, coalesce(*labels, lit("unknown")).alias("bucket")
    ).agg(count("*").alias("open_tickets"), F.max("age").alias("oldest_minutes"))


def channel_mix(fact: DataFrame, clock: str = "calendar") -> DataFrame:
    """Compute the ticket count, share of total, resolved count and mean durations per channel."""
    channels = fact.groupBy("channel").agg(
        measures.tickets(),
        count_if("is_resolved").alias("resolved"),
        *measures.mean_durations(clock),
    )
    return channels.select(
        "channel",
        "tickets",
        measures.share(),
        "resolved",
        "mean_reply",
        "mean_resolution",
    )


def demand_pattern(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tickets created per ``weekday`` (0 is Monday) and hour, with their share of the group total."""
    grouped = fact.filter("created_at IS NOT NULL").groupBy(
        *by,
        weekday("created_at").alias("weekday"),
        hour("created_at").alias("hour_of_day"),
    )
    return grouped.agg(measures.tickets()).select("*", measures.share(by))
