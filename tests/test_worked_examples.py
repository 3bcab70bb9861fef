"""Small test cases with hand-computed results, for reports otherwise only checked against their reference SQL."""

from datetime import date

import pytest

from desklake import schemas
from desklake.catalog import get_named_queries
from tests.builders import (
    at,
    make_dataframe,
    policy,
    snapshot_pairs,
    ticket,
    ticket_feed,
    user_feed,
)
from tests.support import assert_rows, rows

FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named query over four synthetic tickets, as of 1 April 2020.

    Ticket 1 was created on a Monday, got one reply and was solved in February. Ticket 2 was reopened and solved in
    March without a reply. Ticket 3 is urgent and has been unanswered for two days. Ticket 4 was deleted.
    """
    data_dir = tmp_path_factory.mktemp("worked")
    ticket_fields = {"group_id": 4, "assignee_id": 7, "created_at": "2020-02-03T09:30"}
    answered_metrics = {
        "replies": 1,
        "reopens": 0,
        "assignee_stations": 1,
        "on_hold_time_in_minutes": {"calendar": 30},
    }
    unanswered_metrics = {
        "replies": 0,
        "reopens": 1,
        "assignee_stations": 2,
        "solved_at": at("2020-03-02"),
    }
    fast_resolution = {"metric_set": answered_metrics, "reply": 30, "resolution": 150}
    slow_resolution = {"metric_set": unanswered_metrics, "resolution": 9000}
    tickets = [
        ticket(2, 1, "2020-02-03T09:30", "web", status="new", **ticket_fields),
        ticket(3, 1, "2020-02-03T09:30", "web", status="a later copy", **ticket_fields),
        ticket(
            1,
            1,
            "2020-02-03T12:00",
            "Web",
            status="Solved",
            tags=["vpn", "vpn"],
            **ticket_fields,
            **fast_resolution,
        ),
        ticket(4, 1, "2020-02-03T10:00", "web", status="open", **ticket_fields),
        ticket(
            5,
            2,
            "2020-03-05",
            "web",
            status="closed",
            tags=["vpn", None],
            **ticket_fields,
            **slow_resolution,
        ),
        ticket(
            6,
            3,
            "2020-03-29",
            "chat",
            priority="URGENT",
            created_at="2020-03-30",
            tags=["vpn"],
            reply=None,
        ),
        ticket(7, 4, "2020-03-31", "web", status="deleted", **ticket_fields),
    ]
    name_history = [
        ("2020-01-01", "Pat"),
        ("2020-01-02", "Pat"),
        ("2020-01-03", "Sam"),
        ("2020-01-04", "Pat"),
    ]
    users = [
        {"seq": n, "id": 7, "fetched_at": at(day), "name": name}
        for n, (day, name) in enumerate(name_history)
    ]
    snapshot_fields = {
        "group_id": 4,
        "created_at": "2020-02-03T00:00:00Z",
        "updated_at": "2020-02-04T00:00:00Z",
    }
    scores = ["good", "good", "bad", "offered", "unoffered"]
    rated_tickets = [
        {"id": n, **snapshot_fields, "satisfaction_rating": {"score": score}}
        for n, score in enumerate(scores)
    ]
    tables = {
        "ticket_feed": ticket_feed(spark, *tickets),
        "user_feed": user_feed(spark, *users),
        "snapshot_files": snapshot_pairs(
            spark, (rated_tickets, []), (rated_tickets[:1], [])
        ),
        "support_groups": make_dataframe(
            spark, [{"id": 4, "name": "Desk"}], schemas.GROUP_SCHEMA
        ),
        "sla_targets": policy(spark),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return lambda name: get_named_queries()[name](spark, str(data_dir))


def test_operations(run):
    web_row = ("web", 2, 2 / 3, 30.0, 4575.0, 0, 1, 0, 0, 0, 0, 0)
    assert_rows(
        run("view_operations"),
        [web_row, ("chat", 1, 1 / 3, None, None, 1, 1, 0, 1, 0, 0, 0)],
    )


def test_agents(run):
    assert_rows(
        run("view_agent"),
        [(7, 2, 2, 30.0, 30.0, 0.5, 0), (None, 1, 0, None, None, None, 0)],
    )
    productivity_df = run("kpi_agent_productivity").select(
        "assignee_id", "assigned", "closed", "closure_rate"
    )
    assert_rows(productivity_df, [(7, 2, 2, 1.0), (None, 1, 0, 0.0)])


def test_efficiency(run):
    assert_rows(
        run("view_efficiency"),
        [
            (4, "Desk", 2, None, None, 30.0, 0.5, 1.5, None),
            (None, None, 1, *[None] * 6),
        ],
    )


def test_analytics(run):
    assert_rows(
        run("view_analytics"),
        [("vpn", FEBRUARY, 2, 4575.0, 0.5), ("vpn", MARCH, 1, None, None)],
    )


def test_demand_pattern(run):
    active_hours_df = run("kpi_demand_pattern").filter("tickets > 0")
    assert rows(active_hours_df, "channel", "weekday", "hour_of_day", "tickets") == [
        ("chat", 0, 0, 1),
        ("web", 0, 9, 2),
    ]


def test_ticket_solved_without_reply_is_not_first_contact_resolution(spark, tmp_path):
    solved_tickets = [
        ticket(n, n, "2020-01-01", status="solved", metric_set={"replies": n})
        for n in (0, 1, 2)
    ]
    ticket_feed(spark, *solved_tickets).write.parquet(
        str(tmp_path / "ticket_feed.parquet")
    )
    assert_rows(
        get_named_queries()["kpi_first_contact_resolution"](spark, str(tmp_path)),
        [(None, None, 3, 1, 1, 1 / 3)],
    )


def test_satisfaction(run):
    assert_rows(run("kpi_satisfaction"), [(4, FEBRUARY, 4, 3, 2, 0.75, 2 / 3)])


def test_version_history(run):
    first, second, third = (
        at(f"2020-02-03T{time}") for time in ("09:30", "10:00", "12:00")
    )
    history_df = run("version_history").filter("id = 1")
    expected = [
        (1, first, second, False, "new"),
        (2, second, third, False, "open"),
        (3, third, None, True, "Solved"),
    ]
    assert (
        rows(history_df, "version_no", "valid_from", "valid_to", "is_current", "status")
        == expected
    )


def test_user_history(run):
    assert rows(
        run("user_history"), "version_no", "name", "valid_from", "valid_to"
    ) == [
        (1, "Pat", at("2020-01-01"), at("2020-01-03")),
        (2, "Sam", at("2020-01-03"), at("2020-01-04")),
        (3, "Pat", at("2020-01-04"), None),
    ]


def test_time_in_status(run):
    durations_df = run("time_in_status").filter("ticket_id = 1 AND status != 'solved'")
    assert rows(durations_df, "status", "total_seconds") == [
        ("new", 1800),
        ("open", 7200),
    ]


def test_resolution_cohorts(run):
    february = [(FEBRUARY, days, 2, 1, 0.5) for days in (1, 3, 7)] + [
        (FEBRUARY, 30, 2, 2, 1.0)
    ]
    march = [(MARCH, 1, 1, 0, 0.0)] + [(MARCH, days, 0, 0, None) for days in (3, 7, 30)]
    assert_rows(run("resolution_cohorts"), february + march)


def test_plausibility(run):
    # Ticket 3 has no status, and its updated_at is one day before its created_at.
    expected = [("no_status", 1, 1 / 3, 3), ("updated_before_created", 1, 1 / 3, 3)]
    assert_rows(run("plausibility_check").filter("tickets > 0"), expected)
