"""Tests for KPI parameters not covered by the named queries, and for consistency between KPIs."""

from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from desklake.insights import requesters, tags
from desklake.kpis import agents, dashboards, durations, sla, slicing, volume
from desklake.operators.fact import minutes, ticket_fact
from desklake.sources import inputs
from tests.builders import at, policy, ticket, ticket_feed
from tests.support import assert_rows, rows

NOW = at("2020-01-27")


def state(ticket_id, created_at, solved_at=None, reply_minutes=None, **fields):
    metrics = {
        "solved_at": solved_at and at(solved_at),
        "reply_time_in_minutes": reply_minutes,
    }
    status = "solved" if solved_at else "open"
    return ticket(
        ticket_id,
        ticket_id,
        "2020-01-26",
        created_at=created_at,
        status=status,
        metric_set=metrics,
        **fields,
    )


@pytest.fixture
def fact(spark):
    """Build a ticket fact table spanning three weeks from Monday, 6 January, with no activity in the second week."""
    tickets = [
        state(
            1,
            "2020-01-06",
            "2020-01-20",
            {"calendar": 900, "business": 61},
            priority="urgent",
            assignee_id=7,
        ),
        state(
            2,
            "2020-01-12T23:59:59",
            None,
            {"calendar": 500, "business": 30},
            channel="web",
            tags=["vpn", None],
        ),
        state(3, "2020-01-21", "2020-01-07", None, channel="web", assignee_id=7),
        state(4, "2020-01-26T23:00", None, None, priority="urgent"),
    ]
    return ticket_fact(ticket_feed(spark, *tickets))


def test_weekly_volume_backlog_and_closures(fact):
    week1, week2, week3 = (date(2020, 1, day) for day in (6, 13, 20))
    assert_rows(
        volume.ticket_volume(fact, "week"), [(week1, 2, 1, 1), (week3, 2, 1, 1)]
    )
    assert_rows(
        volume.backlog_trend(fact, NOW, "week"), [(week1, 2), (week2, 2), (week3, 2)]
    )
    closures = (
        agents.agent_trend(fact, NOW, "week")
        .filter("assignee_id = 7")
        .drop("assignee_id")
    )
    assert_rows(closures, [(week1, 1, None), (week2, 0, -1), (week3, 1, 1)])


def test_backlog_aging_uses_custom_bucket_edges(fact):
    assert rows(volume.backlog_aging(fact, NOW, edges=[0, 14])) == [
        ("0-14", 1, 60),
        ("14+", 1, 14 * 1440),
    ]


def test_sla_is_breached_one_minute_after_target(spark, fact):
    unanswered_df = fact.filter("ticket_id = 4")
    assert rows(
        sla.time_to_breach(unanswered_df, policy(spark), NOW), "metric", "minutes_left"
    )[0] == ("reply", 0)
    assert sla.worst_breaches(
        unanswered_df, policy(spark), NOW + timedelta(seconds=59)
    ).isEmpty()
    breaches_df = sla.worst_breaches(
        unanswered_df, policy(spark), NOW + timedelta(minutes=1)
    )
    assert rows(breaches_df) == [(1, 4, "reply", "urgent", 60, 61, 1)]


def test_business_clock_counts_only_measured_minutes(spark, fact):
    assert rows(
        sla.worst_breaches(fact, policy(spark), NOW, "business"),
        "ticket_id",
        "minutes_over",
    ) == [(1, 1)]
    assert_rows(
        durations.first_response(fact, clocks=["business"]),
        [("business", 2, 45.5, 45.5, 57.9)],
    )


def test_unknown_clocks_and_grains_are_rejected(fact):
    with pytest.raises(ValueError):
        minutes("reply", "lunar")
    with pytest.raises(ValueError):
        volume.ticket_volume(fact, "fortnight")


@pytest.mark.parametrize(
    "filters, expected",
    [
        ({}, [1, 2, 3, 4]),
        ({"start": at("2020-01-06"), "end": at("2020-01-21")}, [1, 2]),
        ({"channel": ["web"], "assignee_id": [7, 8]}, [3]),
        ({"tags": ["vpn", "VPN"]}, [2]),
        ({"tags": []}, []),
    ],
)
def test_slice_tickets_applies_all_filters(fact, filters, expected):
    assert [
        ticket_id
        for (ticket_id,) in rows(slicing.slice_tickets(fact, **filters), "ticket_id")
    ] == expected


def test_totals_reconcile_across_reports(spark, awkward_data):
    fact = ticket_fact(inputs.ticket_feed(spark, awkward_data)).filter(
        "created_at IS NOT NULL"
    )
    as_of = at("2020-07-01")
    open_count = fact.filter("NOT is_resolved").count()

    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    assert (
        sum_column(volume.ticket_volume(fact, "day", by=["priority"]), "still_open")
        == open_count
    )
    assert sum_column(volume.backlog_aging(fact, as_of), "open_tickets") == open_count
    monthly_df = dashboards.executive(
        fact, inputs.sla_targets(spark, awkward_data), as_of
    )
    assert monthly_df.orderBy(desc("month_start")).first().backlog == open_count
    drilldown_df = slicing.drilldown(
        fact, {"channel": "channel", "group": "group_id", "agent": "assignee_id"}
    )
    assert rows(drilldown_df.groupBy("level").sum("open_tickets")) == [
        (level, open_count) for level in ("agent", "channel", "group", "total")
    ]


def test_tag_pairs_does_not_truncate_long_tag_lists(spark):
    shared_tags = [f"tag {n:03d}" for n in range(300)]
    feed = ticket_feed(
        spark,
        *[state(n, "2020-01-06", tags=[*shared_tags, f"only {n}"]) for n in range(3)],
    )
    assert_rows(
        tags.tag_pairs(ticket_fact(feed)),
        [(a, b, 3, 3, 3, 1.0) for a, b in combinations(shared_tags, 2)],
    )


def test_repeat_contact_references_latest_ticket_with_shared_tag(spark):
    specs = {
        1: ("01", ["a", "b"]),
        2: ("02", ["c"]),
        3: ("03", ["a", "b", "d"]),
        4: ("05T00:00:01", ["a"]),
    }
    feed = ticket_feed(
        spark,
        *[
            state(n, f"2020-01-{day}", requester_id=1, tags=t)
            for n, (day, t) in specs.items()
        ],
    )
    assert rows(
        requesters.repeat_contacts(ticket_fact(feed), within=timedelta(days=2))
    ) == [(3, 1, 1, 172_800, 2)]
