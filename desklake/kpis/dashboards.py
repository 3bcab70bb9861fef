"""Tables for the five dashboards. Each is computed in a single pass over the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, explode, lit, months_between

from desklake.functions.time import age_minutes, last_period, period_start
from desklake.kpis import measures, sla
from desklake.kpis.volume import (
    age_buckets,
    closing_backlog,
    fill_missing_periods,
    ticket_flow,
)
from desklake.operators.fact import FREE_TEXT_COLUMNS, distinct_tags, minutes
from desklake.operators.percentiles import summarize_distribution
from desklake.operators.tables import row_counts
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Warehouse


def executive(fact: DataFrame, policy: DataFrame, as_of: datetime) -> DataFrame:
    """Compute monthly created and resolved counts, closing backlog, and SLA compliance by creation month."""
    age = age_minutes("created_at", as_of)
    flow = ticket_flow(
        sla.with_targets(fact.filter("created_at IS NOT NULL"), policy),
        "month",
        **{f"{metric}_met": sla.is_met(metric) for metric in sla.METRICS},
        **{
            f"{metric}_breached": sla.is_breached(metric, age) for metric in sla.METRICS
        },
    )
    return fill_missing_periods(flow, [], as_of, "month").select(
        col("period").alias("month_start"),
        "created",
        "resolved",
        closing_backlog([]),
        *[
            sla.compliance(f"{m}_met", f"{m}_breached").alias(f"{m}_compliance")
            for m in sla.METRICS
        ],
    )


def operations(fact: DataFrame, policy: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each channel's ticket share, mean durations, SLA breaches and open tickets by age in days."""
    with_age = sla.with_targets(fact, policy).withColumn(
        "age", age_minutes("created_at", as_of)
    )
    age = col("age")
    channels = with_age.groupBy("channel").agg(
        measures.tickets(),
        *measures.mean_durations(),
        *[
            count_if(sla.is_breached(metric, age)).alias(f"{metric}_breaches")
            for metric in sla.METRICS
        ],
        *[
            count_if(in_bucket & ~col("is_resolved")).alias(
                "age_" + label.replace("-", "_").replace("+", "_plus")
            )
            for label, in_bucket in age_buckets(age).items()
        ],
    )
    return channels.select(
        "channel", "tickets", measures.share(), *channels.columns[2:]
    )


def agent(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each agent's tickets handled, reply time, reopen rate and month-over-month change in closures."""
    months_ago = months_between(
        last_period(as_of, "month"), period_start("resolved_at", "month")
    )
    count_conditions = {
        "handled": lit(True),
        "closed": col("is_resolved"),
        "reopened": measures.is_reopened(),
        "eligible": measures.was_resolved(),
        "this_month": months_ago == 0,
        "last_month": months_ago == 1,
    }
    agents = summarize_distribution(
        fact, ["assignee_id"], "reply_calendar", {"median_reply": 0.5}, count_conditions
    )
    return agents.selectExpr(
        "assignee_id",
        "handled",
        "closed",
        "mean AS mean_reply",
        "median_reply",
        "try_divide(reopened, eligible) AS reopen_rate",
        "this_month - last_month AS latest_change",
    )


def efficiency(
    fact: DataFrame, groups: DataFrame, clock: str = "calendar"
) -> DataFrame:
    """Compute each group's mean wait and hold times, and mean replies, assignees and groups per ticket."""
    waits = ("agent_wait", "requester_wait", "on_hold")
    counters = ("replies", "assignee_stations", "group_stations")
    means = fact.groupBy("group_id").agg(
        measures.tickets(),
        *[avg(minutes(name, clock)).alias(f"mean_{name}") for name in waits],
        *[avg(name).alias(f"mean_{name}") for name in counters],
    )
    names = groups.selectExpr("id AS group_id", "name AS group_name")
    return means.join(names, "group_id", "left").select(
        "group_id", "group_name", *means.columns[1:]
    )


def analytics(fact: DataFrame, bridge: DataFrame | None = None) -> DataFrame:
    """Compute ticket volume, mean resolution time and reopen rate per tag and creation month.

    Tags come from the ``bridge`` table (one row per ``ticket_id`` and ``tag``) if given, otherwise from ``fact``.
    """
    tagged = (
        fact.withColumn("tag", explode(distinct_tags()))
        if bridge is None
        else fact.join(bridge, "ticket_id")
    )
    return tagged.groupBy(
        "tag", period_start("created_at", "month").alias("month_start")
    ).agg(
        measures.tickets(),
        avg(minutes("resolution")).alias("mean_resolution"),
        measures.reopen_rate(),
    )


def build_dashboards(
    fact: DataFrame,
    policy: DataFrame,
    groups: DataFrame,
    as_of: datetime,
    bridge: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the five dashboard tables, keyed by table name."""
    return {
        "view_executive": executive(fact, policy, as_of),
        "view_operations": operations(fact, policy, as_of),
        "view_agent": agent(fact, as_of),
        "view_efficiency": efficiency(fact, groups),
        "view_analytics": analytics(fact, bridge),
    }


def publish_dashboards(
    warehouse: Warehouse,
    fact: DataFrame,
    policy: DataFrame,
    groups: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Materialize ``fact`` once, publish all five tables in one release for consistency, and return row counts."""
    with work_scope(), warehouse.release() as release:
        tables = build_dashboards(
            materialize(fact.drop(*FREE_TEXT_COLUMNS)), policy, groups, as_of
        )
        for name, table in tables.items():
            release.replace(name, table)
    return row_counts({name: release.read(name) for name in tables})
