"""Analyses of ticket version history: status changes, backlog, group handoffs and agent workload."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    lower,
    min_by,
    struct,
    to_date,
    when,
)

from desklake.functions.time import (
    exact_seconds,
    timestamp_literal,
    last_period,
    periods_between,
    whole_seconds,
)
from desklake.operators.fact import DELETED_STATUS, RESOLVED_STATUSES
from desklake.operators.sequences import (
    WindowApplier,
    next_row,
    apply_per_key,
    previous_row,
    sum_before,
)
from desklake.operators.versions import first_per_key, first_seen
from desklake.sources.scratch import materialize


def _select_tracked_value(feed: DataFrame, value: Column) -> DataFrame:
    """Select the feed's version columns and the ``value`` to track for changes."""
    return feed.select("id", "updated_at", "seq", value.alias("value"))


def _get_value_changes(versions: DataFrame, along: WindowApplier) -> DataFrame:
    """Return each ticket's first version and every change of ``value``, with the previous value as ``old``."""
    with_previous = along(
        versions, ["id"], ["updated_at"], before=previous_row("value")
    )
    changed = with_previous.filter("before IS NULL OR NOT before.value <=> value")
    return changed.selectExpr("id", "updated_at", "value", "before.value AS old")


def _is_open() -> Column:
    return ~coalesce(
        lower("status").isin(*RESOLVED_STATUSES, DELETED_STATUS), lit(False)
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count each status transition and compute its share of all transitions from the same status."""

    def count_ticket_transitions(rows: DataFrame, along: WindowApplier) -> DataFrame:
        changes = _get_value_changes(
            first_seen(rows).filter("value IS NOT NULL"), along
        )
        return changes.filter("old IS NOT NULL").groupBy("id", "old", "value").count()

    transitions = (
        apply_per_key(
            _select_tracked_value(feed, lower("status")), "id", count_ticket_transitions
        )
        .groupBy(col("old").alias("from_status"), col("value").alias("to_status"))
        .agg(F.sum("count").alias("transitions"), count("*").alias("tickets"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_status"))
    return transitions.withColumn("share", col("transitions") / total_outgoing)


def time_in_status(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the number and duration of contiguous intervals per ticket and status, up to ``as_of``."""
    as_of_ts = timestamp_literal(as_of)

    def aggregate_intervals(rows: DataFrame, along: WindowApplier) -> DataFrame:
        intervals = along(
            _get_value_changes(first_seen(rows), along),
            ["id"],
            ["updated_at"],
            after=next_row("updated_at"),
        )
        seconds = whole_seconds("updated_at", coalesce("after.updated_at", as_of_ts))
        return intervals.groupBy(
            col("id").alias("ticket_id"), col("value").alias("status")
        ).agg(
            count("*").alias("spells"),
            F.sum(seconds).alias("total_seconds"),
            F.max(seconds).alias("longest_seconds"),
            F.min("updated_at").alias("first_entered"),
        )

    return apply_per_key(
        _select_tracked_value(
            feed.filter(col("updated_at") < as_of_ts), lower("status")
        ),
        "id",
        aggregate_intervals,
    )


def _compute_backlog_deltas(rows: DataFrame, along: WindowApplier) -> DataFrame:
    """Emit a ``change`` of +1 on the day a ticket enters an open end-of-day state and -1 on the day it leaves."""
    end_of_day_states = first_per_key(rows, ["id", "day"], [desc("updated_at"), "seq"])
    open_intervals = along(
        end_of_day_states, ["id"], ["day"], after=next_row("day")
    ).filter("is_open")
    deltas = open_intervals.selectExpr(
        "status", "assignee_id", "stack(2, day, 1, after.day, -1) AS (since, change)"
    )
    return deltas.filter("since IS NOT NULL")


def backlog_by_status(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Count open tickets, and how many are unassigned, per status at the end of each day before ``as_of``."""
    states = feed.select(
        "id", "updated_at", "seq", "status", "assignee_id"
    ).withColumns(
        {"day": to_date("updated_at"), "is_open": _is_open(), "status": lower("status")}
    )
    daily_deltas = (
        apply_per_key(states, "id", _compute_backlog_deltas)
        .groupBy("status", "since")
        .agg(
            F.sum("change").alias("open_tickets"),
            expr("sum(IF(assignee_id IS NULL, change, 0))").alias("unassigned"),
        )
    )
    status_window = Window.partitionBy("status").orderBy("since")
    backlog = daily_deltas.withColumns(
        {
            "open_tickets": F.sum("open_tickets").over(status_window),
            "unassigned": F.sum("unassigned").over(status_window),
            "through": least(
                date_sub(lead("since").over(status_window), 1),
                last_period(as_of, "day"),
            ),
        }
    )
    days = explode(periods_between(col("since"), col("through"), "day"))
    return backlog.filter("open_tickets > 0").select(
        days.alias("report_date"), "status", "open_tickets", "unassigned"
    )


def _aggregate_handoffs(rows: DataFrame, along: WindowApplier) -> DataFrame:
    """Aggregate ``handoffs``, ``bounces`` and seconds ``held`` per ticket, source group and target group."""
    group_changes = _get_value_changes(
        first_seen(rows).filter("value IS NOT NULL"), along
    )
    with_previous = along(
        group_changes, ["id"], ["updated_at"], before=previous_row("updated_at")
    )
    handoffs = with_previous.groupBy("id", "old", "value").agg(
        count("*").alias("handoffs"),
        F.min("updated_at").alias("first_at"),
        F.sum(exact_seconds("before.updated_at", "updated_at")).alias("held"),
    )
    # Every assignment of a ticket to a given group after the first counts as a bounce.
    is_first_assignment = col("first_at") == F.min("first_at").over(
        Window.partitionBy("id", "value")
    )
    return handoffs.withColumn(
        "bounces", col("handoffs") - is_first_assignment.cast("int")
    ).filter("old IS NOT NULL")


def group_handoffs(feed: DataFrame) -> DataFrame:
    """Compute handoffs, bounces back to an earlier group and mean time before handoff per source and target group."""
    return (
        apply_per_key(
            _select_tracked_value(feed, col("group_id")), "id", _aggregate_handoffs
        )
        .groupBy(col("old").alias("from_group_id"), col("value").alias("to_group_id"))
        .agg(
            F.sum("handoffs").alias("handoffs"),
            count("*").alias("tickets"),
            F.sum("bounces").alias("bounces"),
            (F.sum("held").cast("double") / F.sum("handoffs") / 60).alias(
                "mean_held_minutes"
            ),
        )
    )


def _compute_workload_deltas(rows: DataFrame, along: WindowApplier) -> DataFrame:
    """Emit a ``change`` of +1 when a ticket enters an agent's workload and -1 when it leaves."""
    deltas = _get_value_changes(first_seen(rows), along).selectExpr(
        "updated_at", "stack(2, value, 1, old, -1) AS (assignee_id, change)"
    )
    return deltas.filter("assignee_id IS NOT NULL")


def _compute_peak_workloads(moves: DataFrame, along: WindowApplier) -> DataFrame:
    # Sum per timestamp so that simultaneous changes take effect together.
    net_deltas = moves.groupBy("assignee_id", "updated_at").agg(
        F.sum("change").alias("change")
    )
    open_tickets = col("held_before") + col("change")
    workloads = along(
        net_deltas,
        ["assignee_id"],
        ["updated_at"],
        held_before=sum_before(col("change")),
    )
    return workloads.groupBy("assignee_id").agg(
        F.max(open_tickets).alias("peak_tickets"),
        min_by("updated_at", struct(-open_tickets, "updated_at")).alias("peak_at"),
        F.sum("change").alias("current_tickets"),
    )


def agent_peak_load(feed: DataFrame) -> DataFrame:
    """Return each agent's peak count of concurrent open tickets, when it was first reached, and the current count."""
    assignments = _select_tracked_value(feed, when(_is_open(), col("assignee_id")))
    return apply_per_key(
        materialize(apply_per_key(assignments, "id", _compute_workload_deltas)),
        "assignee_id",
        _compute_peak_workloads,
    )
