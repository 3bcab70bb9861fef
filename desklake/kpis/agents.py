"""Agent performance KPIs. Tickets are attributed to their current assignee; unassigned tickets get a separate row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    rank,
    try_divide,
    when,
)

from desklake.kpis.volume import fill_missing_periods, ticket_flow
from desklake.operators.fact import minutes
from desklake.operators.percentiles import summarize_distribution


def agent_productivity(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Count assigned and closed tickets per agent. ``users`` has one row per ``id``, with its ``name``."""
    agents = fact.groupBy("assignee_id").agg(
        count("*").alias("assigned"), count_if("is_resolved").alias("closed")
    )
    names = users.selectExpr("id AS assignee_id", "name AS agent_name")
    return agents.join(names, "assignee_id", "left").selectExpr(
        "assignee_id",
        "agent_name",
        "assigned",
        "closed",
        "closed / assigned AS closure_rate",
    )


def agent_trend(fact: DataFrame, as_of: datetime, grain: str = "month") -> DataFrame:
    """Count closed tickets per agent and ``period``, with the period-over-period change."""
    by = ["assignee_id"]
    periods = fill_missing_periods(ticket_flow(fact, grain, by), by, as_of, grain)
    prev_resolved = lag("resolved").over(Window.partitionBy(*by).orderBy("period"))
    return periods.select(
        *by,
        "period",
        col("resolved").alias("closed"),
        (col("resolved") - prev_resolved).alias("closed_change"),
    )


def peer_comparison(fact: DataFrame, clock: str = "business") -> DataFrame:
    """Compare each agent's median resolution time with the group median and rank agents within each group."""
    resolved = (
        fact.filter("is_resolved")
        .select("group_id", "assignee_id", minutes("resolution", clock).alias("value"))
        .dropna()
    )
    # Duplicate each ticket with a null assignee so it counts toward both the agent and the group median.
    with_group_rows = resolved.withColumn(
        "assignee_id", explode(array("assignee_id", lit(None)))
    )
    medians = summarize_distribution(
        with_group_rows, ["group_id", "assignee_id"], "value", {"agent_median": 0.5}
    )
    group_window = Window.partitionBy("group_id")
    group_median = F.max(when(col("assignee_id").isNull(), col("agent_median"))).over(
        group_window
    )
    agents = medians.withColumn("group_median", group_median).filter(
        "assignee_id IS NOT NULL"
    )
    return agents.select(
        "group_id",
        "assignee_id",
        "measured",
        "agent_median",
        "group_median",
        try_divide("agent_median", "group_median").alias("ratio"),
        rank().over(group_window.orderBy("agent_median")).alias("rank_no"),
    )
