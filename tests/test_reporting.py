"""End-to-end tests from snapshots and landed pages to warehouse tables and dashboards. All records are synthetic."""

from datetime import date

from pyspark.sql.functions import col, lit

from desklake import schemas
from desklake.cli import main
from desklake.kpis import queries as kpis
from desklake.operators.tables import TICKET_KEYS, ticket_records
from desklake.plans import queries as jobs
from desklake.plans.full_refresh import refresh_from_pairs
from desklake.plans.load import upsert_tickets
from desklake.plans.reporting import (
    DASHBOARD_DIMENSIONS,
    read_dashboard_metrics,
    rebuild_reports,
)
from desklake.sources.warehouse import Warehouse
from desklake.statements import get_query_sql
from desklake.streaming import pages as page_refresh
from desklake.streaming.queries import stream_warehouse_refresh
from tests.builders import (
    at,
    make_dataframe,
    pages,
    policy,
    snapshot_pairs,
    ticket,
    ticket_feed,
    ticket_page,
    user_page,
)
from tests.support import assert_rows, get_data_dir, rows, run_sql


def record(number, day, **fields):
    return {
        "id": number,
        "created_at": "2020-03-01T00:00:00Z",
        "updated_at": f"2020-03-0{day}T00:00:00Z",
        **fields,
    }


def counts(metrics_df):
    """Return ticket counts keyed by (dashboard, member, member_name)."""
    counts_df = metrics_df.filter(col("measure").isin("backlog", "tickets", "handled"))
    return {
        row[:3]: row[3]
        for row in rows(counts_df, "dashboard", "member", "member_name", "figure")
    }


def test_two_page_refresh_cycles_update_all_dashboards(spark, tmp_path, warehouse):
    paths = {
        name: str(tmp_path / f"{name}.parquet")
        for name in ("tickets", "users", "groups", "targets")
    }
    make_dataframe(
        spark, [{"id": 4, "name": "Desk"}], schemas.GROUP_SCHEMA
    ).write.parquet(paths["groups"])
    policy(spark).write.parquet(paths["targets"])

    def run_cycle(first_id, **responses_by_entity):
        for entity, responses in responses_by_entity.items():
            pages(spark, *responses, first_id=first_id).write.mode("append").parquet(
                paths[entity]
            )
        options = [f"--{name}={path}" for name, path in paths.items()]
        assert (
            main(
                [
                    "follow",
                    *options,
                    "--output",
                    warehouse.root,
                    "--as-of",
                    "2020-04-01",
                    "--once",
                ]
            )
            == 0
        )
        return counts(read_dashboard_metrics(warehouse.current()))

    web = {"via": {"channel": "Web"}, "group_id": 4, "assignee_id": 7, "tags": ["vpn"]}
    incomplete_export = ticket_page(
        [record(2, 2, via={"channel": "chat"}), record(3, 1, status="stale")],
        last=False,
    )
    complete_export = ticket_page(
        [record(1, 2, **web), record(2, 2, **web), record(3, 2, **web), {"id": "x"}],
        last=True,
    )
    user_responses = [
        (n, 0, 200, user_page([{"id": 7, "name": name}], last=False))
        for n, name in ((1, "Older"), (2, "Pat"))
    ]
    assert run_cycle(
        0,
        tickets=[(1, 0, 200, incomplete_export), (2, 0, 200, complete_export)],
        users=user_responses,
    ) == {
        ("executive", None, None): 3,
        ("operations", "web", None): 3,
        ("agent", "7", "Pat"): 3,
        ("efficiency", "4", "Desk"): 3,
        ("analytics", "vpn", None): 3,
    }
    assert rows(warehouse.read(page_refresh.INCOMPLETE_EXPORTS_TABLE)) == [(1, 1)]

    assert run_cycle(
        2,
        tickets=[(1, 1, 200, ticket_page([record(1, 3, status="deleted")], last=True))],
    ) == {
        ("executive", None, None): 2,
        ("operations", "web", None): 1,
        ("operations", "chat", None): 1,
        ("agent", "7", "Pat"): 1,
        ("agent", None, None): 1,
        ("efficiency", "4", "Desk"): 1,
        ("efficiency", None, None): 1,
        ("analytics", "vpn", None): 1,
    }
    assert rows(warehouse.read(page_refresh.INCOMPLETE_EXPORTS_TABLE)) == []
    assert rows(
        warehouse.read(page_refresh.QUARANTINE_TABLE), "response_id", "pos", "reason"
    ) == [(1, 3, "malformed_value")]


def test_reports_can_be_rebuilt_separately_after_upsert(spark, warehouse):
    unanswered = record(1, 1, priority="urgent", metric_set={"replies": 0})
    refresh_from_pairs(
        warehouse,
        snapshot_pairs(
            spark, ([unanswered, record(2, 1, metric_set={"replies": None})], [])
        ),
    )
    upsert_tickets(
        warehouse,
        ticket_feed(
            spark, ticket(1, 3, "2020-03-02", created_at="2020-03-02", reply=5)
        ),
        batch=1,
    )
    metrics_df = rebuild_reports(warehouse, policy(spark), at("2020-03-03")).filter(
        "dashboard = 'executive'"
    )
    expected = {
        "created": 3,
        "resolved": 0,
        "backlog": 3,
        "reply_compliance": 0.5,
        "resolution_compliance": 0,
    }
    assert dict(rows(metrics_df, "measure", "figure")) == expected
    assert set(rows(metrics_df, "month_start")) == {(date(2020, 3, 1),)}


def test_dashboard_metrics_match_sql_over_stored_tables(spark, warehouse, tmp_path):
    data_dir = get_data_dir("sf0.01")
    metrics_df = jobs.warehouse_to_dashboards(spark, data_dir, warehouse.root)
    stored_df = ticket_records({name: warehouse.read(name) for name in TICKET_KEYS})
    stored_df.withColumn("seq", lit(0)).write.parquet(str(tmp_path / "stored"))
    user_names = dict(rows(warehouse.read("users"), "id", "name"))
    expected = []
    for dashboard, dimension in DASHBOARD_DIMENSIONS.items():
        sql = get_query_sql(getattr(kpis, f"view_{dashboard}")).replace(
            "ticket_feed", f"'{tmp_path}/stored/*.parquet'"
        )
        for row in run_sql(sql, data_dir).to_pylist():
            member, month = row.pop(dimension, None), row.pop("month_start", None)
            name = (
                user_names.get(member)
                if dashboard == "agent"
                else row.pop("group_name", None)
            )
            label = None if member is None else str(member)
            expected += [
                (dashboard, label, month, k, name, None if v is None else float(v))
                for k, v in row.items()
            ]
    assert_rows(metrics_df, expected)


def test_streaming_page_refresh_matches_batch_load(spark, awkward_data, tmp_path):
    stream_warehouse, batch_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("streamed", "loaded")
    )
    metrics_df = stream_warehouse_refresh(
        spark, awkward_data, stream_warehouse.root, cut=at("2020-04-07")
    )
    channels_df = jobs.pages_to_dashboard(spark, awkward_data, batch_warehouse.root)
    assert all(
        rows(stream_warehouse.read(name)) == rows(batch_warehouse.read(name))
        for name in TICKET_KEYS
    )
    ticket_counts_df = metrics_df.filter(
        "dashboard = 'operations' AND measure = 'tickets'"
    )
    assert dict(rows(ticket_counts_df, "member", "figure")) == dict(
        rows(channels_df, "channel", "tickets")
    )
