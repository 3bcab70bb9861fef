"""Test business-hours deadlines, agent utilization and staffing against pure Python reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from desklake.defaults import REPORT_TIME
from desklake.kpis import queries, staffing
from desklake.statements import expand_subqueries
from tests.support import assert_rows, get_data_dir, rows, run_sql

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
MONDAY = datetime(2001, 1, 1)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_data):
    return awkward_data if request.param == "awkward" else get_data_dir("sf0.01")


def select(sql, data_dir):
    return rows(run_sql(expand_subqueries(sql), data_dir))


def union(ranges):
    merged = []
    for start, end in sorted(
        pair for pair in ranges if None not in pair and pair[0] < pair[1]
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def merge_ranges_by_key(keyed_ranges):
    grouped = defaultdict(list)
    for *key, start, end in keyed_ranges:
        grouped[tuple(key)].append((start, end))
    return {key: union(ranges) for key, ranges in grouped.items() if None not in key}


def floor_to_period(timestamp, period):
    return timestamp - (timestamp - MONDAY) % period


def minutes_by_period(ranges, period):
    minutes = defaultdict(float)
    for start, end in ranges:
        while start < end:
            segment_end = min(floor_to_period(start, period) + period, end)
            minutes[floor_to_period(start, period)] += (segment_end - start) / MINUTE
            start = segment_end
    return minutes


def compute_required_agents(load, handle_time, targets):
    agents, blocking_prob = 0, 1.0
    while True:
        agents += 1
        blocking_prob = load * blocking_prob / (agents + load * blocking_prob)
        if agents > load:
            wait_prob = blocking_prob / (1 - load / agents * (1 - blocking_prob))
            if sum(
                1 - wait_prob * math.exp((load - agents) * target / handle_time)
                for target in targets
            ) >= 0.9 * len(targets):
                return agents


def test_utilization(spark, data_dir, small_hot_keys):
    shifts = merge_ranges_by_key(
        select("SELECT agent_id, starts_at, ends_at FROM agent_shifts", data_dir)
    )
    work_log = merge_ranges_by_key(
        select("SELECT agent_id, started_at, ended_at FROM work_log", data_dir)
    )
    expected = []
    for agent in shifts | work_log:
        shift_ranges, work_ranges = shifts.get(agent, []), work_log.get(agent, [])
        overlaps = [
            (max(a, c), min(b, d)) for a, b in shift_ranges for c, d in work_ranges
        ]
        scheduled, worked, busy = (
            minutes_by_period(ranges, WEEK)
            for ranges in (shift_ranges, work_ranges, overlaps)
        )
        for week in scheduled | worked:
            utilization = busy[week] / scheduled[week] if scheduled[week] else None
            expected.append(
                (
                    *agent,
                    week.date(),
                    scheduled[week],
                    busy[week],
                    worked[week] - busy[week],
                    utilization,
                )
            )
    assert_rows(queries.agent_utilization(spark, data_dir), expected)


def test_deadlines(spark, data_dir):
    business_hours = union(
        select("SELECT opens_at, closes_at FROM business_calendar", data_dir)
    )
    expected = []
    for metric, field_prefix in (
        ("reply", "reply_time"),
        ("resolution", "full_resolution_time"),
    ):
        pending_filter = f"NOT is_resolved AND metric_set IS NOT NULL AND metric_set.{field_prefix}_in_minutes.business IS NULL"
        sql = f"SELECT id, created_at, {metric}_target FROM {{{{live_tickets}}}} WHERE created_at IS NOT NULL"
        for ticket_id, created_at, target in select(
            f"{sql} AND {pending_filter}", data_dir
        ):
            open_ranges = [
                (max(opens, created_at), closes)
                for opens, closes in business_hours
                if closes > created_at
            ]
            age = (
                sum(
                    (min(b, REPORT_TIME) - min(a, REPORT_TIME) for a, b in open_ranges),
                    timedelta(),
                )
                // MINUTE
            )
            remaining, deadline = target * MINUTE, None
            for start, end in open_ranges:
                deadline = deadline or (
                    start + remaining if remaining <= end - start else None
                )
                remaining -= end - start
            expected.append((ticket_id, metric, target, age, age > target, deadline))
    assert_rows(queries.sla_business_deadlines(spark, data_dir), expected)


def test_staffing_plan(spark, data_dir):
    business_hours = union(
        select("SELECT opens_at, closes_at FROM business_calendar", data_dir)
    )
    logged_minutes = Counter()
    for _, ticket_id, start, end in select(
        "SELECT DISTINCT entry_id, ticket_id, started_at, ended_at FROM work_log",
        data_dir,
    ):
        for start, end in union([(start, end)]):
            logged_minutes[ticket_id] += (end - start) / MINUTE
    targets = defaultdict(list)
    handle_times = defaultdict(list)
    arrivals = []
    for ticket_id, group_id, created_at, target in select(
        "SELECT id, group_id, created_at, reply_target FROM {{live_tickets}}", data_dir
    ):
        arrival = created_at and next(
            (
                max(opens, created_at)
                for opens, closes in business_hours
                if closes > created_at
            ),
            None,
        )
        if arrival and group_id is not None:
            arrivals.append(arrival)
            targets[group_id, arrival.weekday(), arrival.hour].append(target)
            handle_times[group_id] += (
                [logged_minutes[ticket_id]] if ticket_id in logged_minutes else []
            )
    window_start = floor_to_period(min(arrivals), WEEK)
    window_end = floor_to_period(max(arrivals), WEEK) + WEEK
    weeks = (window_end - window_start) / WEEK
    scheduled = defaultdict(float)
    for (group_id, _), ranges in merge_ranges_by_key(
        select(
            "SELECT group_id, agent_id, starts_at, ends_at FROM agent_shifts", data_dir
        )
    ).items():
        for hour, minutes in minutes_by_period(
            [(max(a, window_start), min(b, window_end)) for a, b in ranges], HOUR
        ).items():
            scheduled[group_id, hour.weekday(), hour.hour] += minutes / 60 / weeks
    expected = []
    for key in targets | scheduled:
        rate = len(targets[key]) / weeks
        durations = handle_times[key[0]]
        mean_handle_time = sum(durations) / len(durations) if durations else None
        required_agents = (
            mean_handle_time
            and compute_required_agents(
                rate * mean_handle_time / 60, mean_handle_time, targets[key]
            )
            if rate
            else 0
        )
        expected.append((*key, rate, mean_handle_time, required_agents, scheduled[key]))
    assert_rows(queries.staffing_plan(spark, data_dir), expected)


@pytest.mark.parametrize("load", [0.01, 3.0, 250_000.5])
def test_erlang_agents_matches_reference_across_loads(spark, load):
    targets = expr(
        "array(struct(0 AS reply_target, 1 AS tickets), struct(5 AS reply_target, 2 AS tickets))"
    )
    required_agents = staffing.erlang_agents(lit(load), lit(30.0), targets, 0.9)
    assert spark.range(1).select(required_agents).first()[0] == compute_required_agents(
        load, 30.0, [0, 5, 5]
    )
