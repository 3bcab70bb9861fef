"""Tests for warehouse upserts, the star schema and load logs. All input data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from desklake import schemas
from desklake.operators.fact import ticket_fact
from desklake.operators.records import snapshot_records
from desklake.operators.tables import TICKET_KEYS, build_ticket_tables, user_table
from desklake.operators.versions import first_seen, latest_version
from desklake.plans import load, logs, star
from desklake.plans.entities import load_entity
from desklake.plans.full_refresh import refresh_from_pairs
from desklake.plans.update import update_from_pages
from desklake.sources import inputs
from tests.builders import (
    make_dataframe,
    pages,
    snapshot_pairs,
    ticket,
    ticket_feed,
    ticket_page,
    user_feed,
    user_page,
)
from tests.support import assert_rows, rows


def ticket_rows(warehouse):
    return {
        name: rows(warehouse.read(name)) for name in (*TICKET_KEYS, load.STATE_TABLE)
    }


def test_only_newer_version_replaces_ticket_and_child_rows(spark, warehouse):
    existing = [
        ticket(10 + n, n, "2020-01-02", "web", status="open", tags=["a", "b"], reply=5)
        for n in (1, 2, 3)
    ]
    load.load_and_reconcile(warehouse, ticket_feed(spark, *existing), user_feed(spark))
    changes = ticket_feed(
        spark,
        ticket(1, 1, "2020-01-03", status="newer", tags=[]),
        ticket(2, 2, "2020-01-02", status="equal", tags=["x"]),
        ticket(3, 3, "2020-01-01", status="stale", tags=["x"]),
        ticket(4, 4, "2019-01-01", status="unknown", tags=[None]),
    )
    load.upsert_tickets(warehouse, changes, batch=1)
    assert rows(warehouse.read("tickets"), "id", "status") == [
        (1, "newer"),
        (2, "open"),
        (3, "open"),
        (4, "unknown"),
    ]
    assert rows(warehouse.read("tags")) == [
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
        (4, None),
    ]
    assert rows(warehouse.read("via"), "ticket_id", "channel") == [
        (1, None),
        (2, "web"),
        (3, "web"),
        (4, None),
    ]
    reply_times = rows(
        warehouse.read("ticket_metrics"), "owner_id", "reply_time_in_minutes_calendar"
    )
    assert reply_times == [(1, None), (2, 5), (3, 5), (4, None)]

    merged_rows = ticket_rows(warehouse)
    load.upsert_tickets(warehouse, changes, batch=2)
    assert ticket_rows(warehouse) == merged_rows
    with pytest.raises(InterruptedError), warehouse.release() as release:
        load.merge_tickets(
            release, ticket_feed(spark, ticket(20, 2, "2021-01-01")), batch=3
        )
        raise InterruptedError
    assert ticket_rows(warehouse) == merged_rows


def test_single_ticket_upsert_reads_and_rewrites_only_its_partition(spark, warehouse):
    ids = [5, 70_000, 70_001, 140_000]
    load.upsert_tickets(
        warehouse,
        ticket_feed(spark, *[ticket(n, n, "2020-01-01", tags=["a"]) for n in ids]),
        batch=0,
    )
    tables = (*TICKET_KEYS, load.STATE_TABLE)
    before = warehouse.current()
    other_dirs = {
        path
        for name in tables
        for path in before.folders(name)
        if not path.endswith("=1")
    }
    assert len(other_dirs) == 2 * len(tables)
    # Corrupt the other partitions' files so that the merge fails if it reads any of them.
    original_contents = {
        file: file.read_bytes()
        for path in other_dirs
        for file in Path(path).glob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    load.upsert_tickets(
        warehouse,
        ticket_feed(spark, ticket(1, 70_000, "2020-01-02", tags=["b"])),
        batch=1,
    )
    for file, content in original_contents.items():
        file.write_bytes(content)

    after = warehouse.current()
    assert {
        path
        for name in tables
        for path in set(after.folders(name)) & set(before.folders(name))
    } == other_dirs
    assert_rows(after.read("tags"), [(n, "b" if n == 70_000 else "a") for n in ids])
    assert (
        "Join"
        not in after.read("tickets")._jdf.queryExecution().executedPlan().toString()
    )


def test_snapshot_ticket_with_null_updated_at_is_replaced_by_any_version(
    spark, warehouse
):
    refresh_from_pairs(
        warehouse,
        snapshot_pairs(spark, ([{"id": 1, "status": "undated", "tags": ["a"]}], [])),
    )
    load.upsert_tickets(
        warehouse,
        ticket_feed(spark, ticket(1, 1, "2019-01-01", status="dated")),
        batch=1,
    )
    assert rows(warehouse.read("tickets"), "status") == [("dated",)]
    assert rows(warehouse.read("tags")) == []


def test_out_of_order_upserts_match_full_load(spark, warehouse, awkward_data):
    feed = inputs.ticket_feed(spark, awkward_data)
    for batch in range(3):
        load.upsert_tickets(
            warehouse, first_seen(feed).filter(f"pmod(hash(seq), 3) = {batch}"), batch
        )
    for name, expected_df in build_ticket_tables(latest_version(feed)).items():
        assert rows(warehouse.read(name)) == rows(expected_df)


def test_user_upsert_overwrites_existing_rows_and_is_idempotent(spark, warehouse):
    load.upsert_users(
        warehouse,
        user_feed(spark, *[{"seq": n, "id": n, "name": "Pat"} for n in (1, 2, 3)]),
    )
    changes = user_feed(
        spark,
        {"seq": 4, "id": 1},
        {"seq": 5, "id": 2, "name": "Pat"},
        {"seq": 6, "id": 4},
    )
    actions = rows(load.upsert_users(warehouse, changes), "id", "action")
    assert actions == [(1, "updated"), (2, "unchanged"), (4, "inserted")]
    assert rows(load.upsert_users(warehouse, changes), "action") == [("unchanged",)] * 3
    with pytest.raises(Exception, match="lost connection"):
        load.upsert_users(
            warehouse,
            changes.withColumn("name", raise_error("lost connection").cast("string")),
        )
    assert rows(warehouse.read("users"), "id", "name") == [
        (1, None),
        (2, "Pat"),
        (3, "Pat"),
        (4, None),
    ]


def test_incremental_update_reads_only_new_pages(spark, warehouse):
    def make_version(day, status):
        return {"id": 1, "updated_at": f"2020-01-0{day}T00:00:00Z", "status": status}

    first_page = (
        1,
        0,
        200,
        ticket_page([make_version(1, "new"), {"id": 2}], last=False),
    )
    second_page = (
        2,
        0,
        200,
        ticket_page([make_version(1, "copy"), make_version(2, "solved")], last=True),
    )
    users = pages(
        spark,
        (
            1,
            0,
            200,
            user_page([{"id": 5, "name": "old"}, {"id": 5, "name": "new"}], last=True),
        ),
    )
    update_from_pages(
        warehouse,
        pages(spark, first_page, (*second_page[:3], second_page[3][:20])),
        users,
    )
    update_from_pages(warehouse, pages(spark, first_page, second_page), users)

    feed = warehouse.read("ticket_feed")
    assert rows(feed, "seq", "run_id", "status") == [
        (0, 1, "new"),
        (2, 2, "copy"),
        (3, 2, "solved"),
    ]
    assert (
        rows(ticket_fact(feed), "status")
        == rows(warehouse.read("tickets"), "status")
        == [("solved",)]
    )
    assert rows(warehouse.read("ticket_feed_quarantine"), "pos", "reason") == [
        (1, "null_updated_at")
    ]
    assert rows(warehouse.read("users"), "name") == [("new",)]
    logged_counts = dict(
        rows(warehouse.read("run_log").filter("release = 2"), "table_name", "row_count")
    )
    assert logged_counts == {"ticket_feed": 2, "tickets": 1, "user_feed": 0, "users": 0}


def test_load_that_drops_rows_is_flagged_and_not_published(
    spark, warehouse, monkeypatch
):
    feeds = ticket_feed(spark, ticket(1, 1, "2020-01-01")), user_feed(
        spark, {"seq": 1, "id": 1}, {"seq": 2, "id": 2}
    )
    load.load_and_reconcile(warehouse, *feeds)
    monkeypatch.setattr(
        load, "user_table", lambda *args: user_table(*args).filter("id = 1")
    )
    report = load.load_and_reconcile(warehouse, *feeds)
    assert rows(report.filter("difference != 0"), "table_name", "difference") == [
        ("users", 1)
    ]
    assert rows(warehouse.read("run_log").select("release", "outcome").distinct()) == [
        (1, "loaded"),
        (2, "unbalanced"),
    ]
    assert warehouse.read("users").count() == 2


def test_audit_rerun_replaces_reprocessed_runs_and_keeps_earlier_ones(spark, warehouse):
    initial = [
        ticket(1, 1, "2020-01-02", run_id=1),
        ticket(2, 1, "2020-01-01", run_id=2),
    ]
    changes = [
        ticket(3, 1, "2020-01-03", run_id=2),
        ticket(4, 2, "2020-01-03", run_id=3),
    ]
    audit = logs.record_audit(warehouse, ticket_feed(spark, *initial), user_feed(spark))
    assert rows(audit, "run_id", "outcome") == [(1, "changed"), (2, "no_change")]
    audit = logs.record_audit(
        warehouse, ticket_feed(spark, *initial, *changes), user_feed(spark), from_run=2
    )
    assert rows(audit, "run_id", "rows_read", "inserted", "updated") == [
        (1, 1, 1, 0),
        (2, 2, 0, 1),
        (3, 1, 1, 0),
    ]


def test_next_run_resumes_from_stored_cursor(spark, warehouse):
    timestamps = [50, 300, 200, None]
    runs = [
        ticket(n, n, "2020-01-01", run_id=n, generated_timestamp=ts)
        for n, ts in enumerate(timestamps)
    ]
    assert logs.read_cursor(warehouse, start=100) == (None, 100)
    logs.advance_cursor(warehouse, ticket_feed(spark, *runs[:2]), start=100)
    assert logs.read_cursor(warehouse) == (1, 300)
    history = logs.advance_cursor(warehouse, ticket_feed(spark, *runs), start=100)
    assert rows(history) == [
        (0, 100, 100, 1, 1, 0),
        (1, 100, 300, 1, 0, 0),
        (2, 300, 300, 1, 1, 0),
        (3, 300, 300, 1, 0, 1),
    ]


def test_star_schema_is_queryable_and_rejects_duplicate_keys(spark, warehouse):
    dimension_fields = {"group_id": 8, "requester_id": 5, "tags": ["a", "a", None]}
    solved_ticket = ticket(
        1, 1, "2020-01-06", created_at="2020-01-04", status="solved", **dimension_fields
    )
    fact = ticket_fact(ticket_feed(spark, solved_ticket))
    users = user_table(user_feed(spark, {"seq": 1, "id": 5, "name": "Pat"}))
    groups = make_dataframe(spark, [{"id": 7, "name": "Desk"}], schemas.GROUP_SCHEMA)
    star.build_star(warehouse, fact, users, groups)
    joined_df = spark.sql(
        """SELECT tag, u.name, g.listed, d.is_weekend, (SELECT count(*) FROM dim_date)
           FROM fact_ticket f JOIN bridge_ticket_tag USING (ticket_id) JOIN dim_user u ON u.id = f.requester_id
           JOIN dim_group g ON g.id = f.group_id JOIN dim_date d ON d.date = f.created_date"""
    )
    assert rows(joined_df) == [("a", "Pat", False, True, 3)]
    with pytest.raises(ValueError, match="fact_ticket"):
        star.build_star(warehouse, fact, users.union(users), groups)
    assert warehouse.read("fact_ticket").count() == 1


def test_records_with_malformed_values_are_written_to_rejects_table(spark, warehouse):
    raw_df = snapshot_records(
        snapshot_pairs(spark, ([], [{"id": 1, "name": "Desk"}, {"id": "one"}])), "users"
    )
    assert rows(load_entity(warehouse, "groups", raw_df, schemas.GROUP_FIELDS)) == [
        (1, 0, 1, "Desk")
    ]
    assert_rows(
        warehouse.read("groups_rejects").selectExpr("pos", "inline(malformed)"),
        [(1, "id", "bigint", "one")],
    )
