"""Agent utilization, and staffing requirements by hour of the week."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from desklake.functions.time import MICROS_PER_MINUTE, from_micros, to_micros
from desklake.kpis.sla import with_targets
from desklake.operators.opening_hours import OpeningHours
from desklake.operators.records import union_batches
from desklake.operators.sequences import (
    WindowApplier,
    apply_per_key,
    previous_row,
    sum_before,
)
from desklake.sources.scratch import materialize

_MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_MICROS_PER_WEEK = 7 * 24 * _MICROS_PER_HOUR
# The Unix epoch is a Thursday, so this offset aligns week boundaries to Monday.
_MONDAY_OFFSET_MICROS = -3 * 24 * _MICROS_PER_HOUR


def _to_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Convert rows to ``[since, until)`` intervals in microseconds, dropping null keys and empty intervals."""
    valid_df = df.dropna(subset=list(keys)).filter(col(start_col) < col(end_col))
    return valid_df.select(
        *keys, to_micros(start_col).alias("since"), to_micros(end_col).alias("until")
    )


def _to_disjoint_intervals(
    intervals_by_kind: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Split each key's intervals into disjoint segments, flagging which kinds of interval cover each segment.

    Uses a sweep line: starts (+1) and ends (-1) are summed per timestamp, then accumulated in time order.
    """
    boundary_events = [
        df.selectExpr(*keys, f"stack(2, since, 1, until, -1) AS (until, {kind})")
        for kind, df in intervals_by_kind.items()
    ]
    net_deltas = (
        union_batches(*boundary_events)
        .groupBy(*keys, "until")
        .agg(*[zeroifnull(F.sum(kind)).alias(kind) for kind in intervals_by_kind])
    )

    def build_segments(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        overlap_counts = {
            f"{kind}_depth": sum_before(col(kind)) for kind in intervals_by_kind
        }
        windowed = apply_window(
            df, keys, ["until"], before=previous_row("until"), **overlap_counts
        )
        flags = [f"{kind}_depth > 0 AS {kind}" for kind in intervals_by_kind]
        return windowed.selectExpr(
            *keys, "before.until AS since", "until", *flags
        ).filter(" OR ".join(intervals_by_kind))

    return apply_per_key(materialize(net_deltas), keys[0], build_segments)


def _floor_to_period(epoch_micros: Column, period_micros: int) -> Column:
    return epoch_micros - pmod(epoch_micros - _MONDAY_OFFSET_MICROS, period_micros)


def _split_by_period(intervals: DataFrame, period_micros: int) -> DataFrame:
    """Split intervals at week or hour boundaries, adding the overlap with each ``period`` as ``micros``."""
    periods = sequence(
        _floor_to_period(col("since"), period_micros),
        col("until") - 1,
        lit(period_micros),
    )
    overlap = least("until", col("period") + period_micros) - greatest(
        "since", "period"
    )
    return intervals.withColumn("period", explode(periods)).withColumn(
        "micros", overlap.cast("double")
    )


def utilization(shifts: DataFrame, work_log: DataFrame) -> DataFrame:
    """Compute shift minutes, on-shift and off-shift ticket work, and utilization per agent and week.

    Overlapping or duplicate shifts and work log entries count once. Intervals are split at week boundaries.
    """
    intervals_by_kind = {
        "on_shift": _to_intervals(shifts, ["agent_id"], "starts_at", "ends_at"),
        "working": _to_intervals(work_log, ["agent_id"], "started_at", "ended_at"),
    }
    conditions = {
        "shift": "on_shift",
        "busy": "on_shift AND working",
        "off_shift": "working AND NOT on_shift",
    }
    sum_exprs = [
        expr(f"sum(IF({condition}, micros, 0)) / {MICROS_PER_MINUTE} AS {name}_minutes")
        for name, condition in conditions.items()
    ]
    week_start = from_micros("period").cast("date").alias("week_start")
    weekly_totals = (
        _split_by_period(
            _to_disjoint_intervals(intervals_by_kind, ["agent_id"]), _MICROS_PER_WEEK
        )
        .groupBy("agent_id", week_start)
        .agg(*sum_exprs)
    )
    return weekly_totals.withColumn(
        "utilization", try_divide("busy_minutes", "shift_minutes")
    )


def erlang_agents(
    load: Column, handle_minutes: Column, targets: Column, service_level: float
) -> Column:
    """Return the minimum agent count above ``load`` that answers a ``service_level`` share of tickets on time.

    ``targets`` is an array of structs with ``reply_target`` minutes and ``tickets`` counts. The wait probability
    is Erlang C, derived from the Erlang B recurrence. The recurrence converges regardless of its initial value,
    so it only needs to cover a few standard deviations on either side of the load.
    """
    margin = 12 * sqrt(load) + 20
    agent_counts = sequence(greatest(floor(load - margin), lit(1)), ceil(load + margin))
    total_tickets = aggregate(targets, lit(0.0), lambda acc, x: acc + x.tickets)

    def step(state: Column, agents: Column) -> Column:
        blocking_prob = load * state.blocked / (agents + load * state.blocked)
        wait_prob = agents * blocking_prob / (agents - load * (1 - blocking_prob))
        rate = (agents - load) / handle_minutes
        late_if_queued = aggregate(
            targets,
            lit(0.0),
            lambda acc, x: acc + x.tickets * exp(-rate * x.reply_target),
        )
        meets_sla = when(
            agents > load,
            1 - wait_prob * late_if_queued / total_tickets >= service_level,
        )
        return struct(
            blocking_prob.alias("blocked"),
            coalesce(state.needed, when(meets_sla, agents)).alias("needed"),
        )

    return aggregate(
        agent_counts, expr("struct(1D AS blocked, bigint(NULL) AS needed)"), step
    )["needed"].cast("int")


def _hour_of_week(micros_col: str) -> Column:
    return (
        (
            pmod(col(micros_col) - _MONDAY_OFFSET_MICROS, _MICROS_PER_WEEK)
            / _MICROS_PER_HOUR
        )
        .cast("int")
        .alias("hour")
    )


def staffing_plan(
    fact: DataFrame,
    policy: DataFrame,
    hours: OpeningHours,
    work_log: DataFrame,
    shifts: DataFrame,
    service_level: float = 0.9,
) -> DataFrame:
    """Compare the agents needed to meet reply targets with those ``scheduled``, per group and hour of the week.

    Tickets created outside business hours arrive at the next opening time. ``arrivals`` and ``scheduled`` are
    averaged over all weeks from the first arrival through the last. ``handle_minutes`` is the mean work logged
    on a group's tickets.
    """
    valid_tickets = fact.dropna(subset=["created_at", "group_id"]).withColumn(
        "created", to_micros("created_at")
    )
    arrivals = with_targets(valid_tickets, policy).withColumn(
        "arrival", hours.next_open(col("created"))
    )
    tickets = materialize(
        arrivals.select("ticket_id", "group_id", "reply_target", "arrival")
    ).dropna()
    first_week, last_week = tickets.agg(
        *[
            zeroifnull(_floor_to_period(agg_fn("arrival"), _MICROS_PER_WEEK))
            for agg_fn in (F.min, F.max)
        ]
    ).first()
    num_weeks = (last_week - first_week) // _MICROS_PER_WEEK + 1

    by_target = tickets.groupBy(
        "group_id", _hour_of_week("arrival"), "reply_target"
    ).agg(count("*").alias("tickets"))
    demand = by_target.groupBy("group_id", "hour").agg(
        (F.sum("tickets") / num_weeks).alias("arrivals"),
        sort_array(collect_list(struct("reply_target", "tickets"))).alias("targets"),
    )

    entries = _to_intervals(
        work_log, ["ticket_id", "entry_id"], "started_at", "ended_at"
    ).distinct()
    logged_minutes = entries.groupBy("ticket_id").agg(
        expr(f"sum((until - since) / {MICROS_PER_MINUTE}) AS minutes")
    )
    handle_times = (
        logged_minutes.join(tickets, "ticket_id")
        .groupBy("group_id")
        .agg(avg("minutes").alias("handle_minutes"))
    )

    shift_keys = ["agent_id", "group_id"]
    clipped_bounds = {
        "since": greatest("since", lit(first_week)),
        "until": least("until", lit(last_week + _MICROS_PER_WEEK)),
    }
    shift_intervals = _to_intervals(
        shifts.limit(0) if tickets.isEmpty() else shifts,
        shift_keys,
        "starts_at",
        "ends_at",
    )
    hourly_shifts = _split_by_period(
        _to_disjoint_intervals(
            {
                "on_shift": shift_intervals.withColumns(clipped_bounds).filter(
                    "since < until"
                )
            },
            shift_keys,
        ),
        _MICROS_PER_HOUR,
    )
    supply = hourly_shifts.groupBy("group_id", _hour_of_week("period")).agg(
        (F.sum("micros") / _MICROS_PER_HOUR / num_weeks).alias("scheduled")
    )

    plan = demand.join(supply, ["group_id", "hour"], "full").join(
        handle_times, "group_id", "left"
    )
    agents_needed = erlang_agents(
        col("load"), col("handle_minutes"), col("targets"), service_level
    )
    return plan.withColumn("load", col("arrivals") * col("handle_minutes") / 60).select(
        "group_id",
        expr("int(hour DIV 24) AS weekday"),
        expr("hour % 24 AS hour_of_day"),
        zeroifnull("arrivals").alias("arrivals"),
        "handle_minutes",
        when(col("arrivals").isNull(), 0)
        .when(col("load").isNotNull(), agents_needed)
        .alias("agents_needed"),
        zeroifnull("scheduled").alias("scheduled"),
    )
