"""Tests for a full warehouse refresh from snapshot files. The corrupt files and user records are synthetic."""

import json
from datetime import timedelta
from functools import reduce

import pytest

from desklake import schemas
from desklake.kpis import durations, sla, volume
from desklake.operators.records import explode_json_arrays, type_records
from desklake.operators.versions import latest_version
from desklake.plans import full_refresh
from desklake.plans.full_refresh import refresh_from_files, refresh_from_pairs
from desklake.plans.load import WAREHOUSE_TABLES, read_ticket_fact
from desklake.plans.star import build_star
from desklake.sources import inputs
from desklake.sources.snapshots import write_snapshot
from tests.builders import at, make_dataframe, policy, snapshot_pairs
from tests.support import assert_rows, rows

FIRST = "2024-03-01T09:00:00Z"
SECOND = "2024-03-02T10:00:00Z"
THIRD = "2024-03-03T09:00:00Z"
TICKETS = [
    {
        "id": 1,
        "created_at": FIRST,
        "updated_at": FIRST,
        "status": "new",
        "tags": ["triage"],
    },
    {
        "id": 2,
        "created_at": "2024-03-02T08:00:00Z",
        "updated_at": SECOND,
        "status": "open",
        "subject": "first copy",
        "via": {
            "channel": "web",
            "source": {"rel": "follow_up", "from": {"ticket_id": 1}},
        },
        "metric_set": {
            "ticket_id": 2,
            "reopens": 1,
            "reply_time_in_minutes": {"calendar": 120},
        },
    },
    {"id": 2, "updated_at": SECOND, "subject": "second copy", "tags": ["lost"]},
    {
        "id": 1,
        "created_at": FIRST,
        "updated_at": THIRD,
        "status": "solved",
        "priority": "urgent",
        "tags": ["vpn", "vpn", None],
        "via": {"channel": "email"},
        "metric_set": {
            "ticket_id": 1,
            "reopens": 0,
            "reply_time_in_minutes": {"calendar": 60},
            "full_resolution_time_in_minutes": {"calendar": 2880},
        },
    },
    {
        "id": 3_000_000_000,
        "created_at": THIRD,
        "updated_at": THIRD,
        "status": "new",
        "group_id": "7",
        "other": {},
    },
]
USERS = [
    {"id": 20_000_000_001, "name": "Agent Ø", "photo": {"content_url": "a.png"}},
    {"id": 5, "photo": None},
]


def test_refresh_loads_five_tables_usable_by_reports(spark, warehouse):
    report_df = refresh_from_pairs(warehouse, snapshot_pairs(spark, (TICKETS, USERS)))
    assert rows(report_df) == [(1, "loaded", 3, 3, 3, 3, 2)]
    assert rows(warehouse.read("tickets"), "id", "status", "subject", "group_id") == [
        (1, "solved", None, None),
        (2, "open", "first copy", None),
        (3_000_000_000, "new", None, 7),
    ]
    assert rows(warehouse.read("ticket_metrics"), "ticket_id", "reopens") == [
        (1, 0),
        (2, 1),
        (None, None),
    ]
    assert rows(warehouse.read("tags")) == [(1, "vpn"), (1, "vpn"), (1, None)]
    assert rows(warehouse.read("via"), "channel", "source_ticket_id") == [
        ("email", None),
        ("web", 1),
        (None, None),
    ]
    assert rows(warehouse.read("users"), "id", "photo_url") == [
        (20_000_000_001, "a.png"),
        (5, None),
    ]
    logged_counts = dict(rows(warehouse.read("run_log"), "table_name", "row_count"))
    assert logged_counts == {
        "tickets": 3,
        "ticket_metrics": 3,
        "tags": 3,
        "via": 3,
        "users": 2,
        "rejects": 0,
    }

    fact_df = read_ticket_fact(warehouse.current())
    as_of = at("2024-03-04")
    assert rows(volume.backlog_aging(fact_df, as_of), "bucket", "open_tickets") == [
        ("0-1", 1),
        ("1-3", 1),
    ]
    groups_df = make_dataframe(spark, [{"id": 7, "name": "Desk"}], schemas.GROUP_SCHEMA)
    star_df = build_star(warehouse, fact_df, warehouse.read("users"), groups_df)
    assert rows(star_df, "ticket_id", "group_name") == [
        (1, None),
        (2, None),
        (3_000_000_000, "Desk"),
    ]
    assert rows(durations.reopen_rate(fact_df)) == [(2, 1, 0.5)]
    assert_rows(
        sla.sla_compliance(fact_df, policy(spark), as_of, clocks=["calendar"]).drop(
            "clock"
        ),
        [("reply", 2, 0, 0, 1, 1.0), ("resolution", 0, 1, 1, 1, 0.0)],
    )


def distinct_values(fields):
    """Return a record with a distinct value at each JSON path, and the expected typed values keyed by path."""
    record, expected_values = {}, {}
    for index, field in enumerate(fields, 1):
        raw_value, expected_values[field.path] = {
            "string": (f"{index:03d}" * 100,) * 2,
            "boolean": (index % 2, bool(index % 2)),
            "timestamp": (
                f"2024-01-01T00:00:00.{index:03d}Z",
                at("2024-01-01") + timedelta(milliseconds=index),
            ),
        }.get(field.type, (index, index))
        *parents, key = field.dotted.split(".")
        reduce(lambda node, name: node.setdefault(name, {}), parents, record)[
            key
        ] = raw_value
    return record, expected_values


def test_maps_each_json_path_to_its_column(spark, warehouse):
    (ticket_json, ticket_values), (user_json, user_values) = map(
        distinct_values, (schemas.TICKET_RECORD_FIELDS, schemas.USER_RECORD_FIELDS)
    )
    refresh_from_pairs(
        warehouse,
        snapshot_pairs(spark, ([ticket_json | {"tags": ["t" * 300]}], [user_json])),
    )

    fields_by_table = {
        "tickets": schemas.TICKET_FIELDS,
        "ticket_metrics": schemas.TICKET_METRIC_FIELDS,
        "via": schemas.VIA_FIELDS,
        "users": schemas.USER_FIELDS,
    }
    for name, fields in fields_by_table.items():
        values = [
            (user_values if name == "users" else ticket_values)[f.path] for f in fields
        ]
        expected = tuple(
            value[: f.width] if f.width else value for f, value in zip(fields, values)
        )
        assert rows(warehouse.read(name).drop("owner_id")) == [expected]
    assert rows(warehouse.read("tags")) == [(1, "t" * 255)]
    assert (
        sum(
            len(warehouse.read(name).drop("owner_id").columns)
            for name in WAREHOUSE_TABLES
        )
        == 75
    )


def test_refresh_preserves_tables_when_all_pairs_are_rejected(spark, warehouse):
    refresh_from_pairs(warehouse, snapshot_pairs(spark, (TICKETS, USERS)))
    invalid_pairs_df = snapshot_pairs(
        spark,
        ('[{"id": 1}] trailing', [{"id": "x"}]),
        ([{"id": None, "metric_set": {"reopens": "many"}}], []),
        ([None], []),
        ([], [{"id": 5}, {"id": "5"}]),
        (TICKETS, USERS),
    )
    report_df = refresh_from_pairs(warehouse, invalid_pairs_df, allow_versions=False)
    expected_outcomes = ["invalid_json", "bad_value", "bad_key", "bad_key", "bad_key"]
    assert rows(report_df) == [
        (n, outcome, 0, 0, 0, 0, 0) for n, outcome in enumerate(expected_outcomes, 1)
    ]
    assert (
        "metric_set.reopens"
        in warehouse.read("rejects").filter("pair_id = 2").first().detail
    )
    assert warehouse.read("tickets").count() == 3
    assert warehouse.read("run_log").filter("release = 2").first().outcome == "rejected"


def test_failed_refresh_preserves_tables_and_empty_refresh_truncates_them(
    spark, warehouse, monkeypatch
):
    refresh_from_pairs(warehouse, snapshot_pairs(spark, (TICKETS, USERS)))
    empty_pair_df = snapshot_pairs(spark, ([], []))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(full_refresh, "log_run", lambda *_: 1 / 0)
        refresh_from_pairs(warehouse, empty_pair_df)
    assert [warehouse.read(name).count() for name in WAREHOUSE_TABLES] == [
        3,
        3,
        3,
        3,
        2,
    ]
    refresh_from_pairs(warehouse, empty_pair_df)
    assert [warehouse.read(name).count() for name in WAREHOUSE_TABLES] == [0] * 5


def test_typed_records_round_trip_through_snapshot_files(
    spark, warehouse, awkward_data
):
    records_df = latest_version(inputs.ticket_feed(spark, awkward_data)).drop(
        "seq", "run_id", "fetched_at"
    )
    snapshot_df = write_snapshot(warehouse, "snapshot", records_df, records_per_file=40)
    assert len(snapshot_df.inputFiles()) == 4
    first_record = json.loads(snapshot_df.first().text)[0]
    assert list(first_record) == sorted(records_df.columns)
    assert rows(
        type_records(explode_json_arrays(snapshot_df), "tickets"), *records_df.columns
    ) == rows(records_df)


def test_written_snapshots_have_no_empty_files_and_are_loadable(spark, warehouse):
    for name, records_per_file in (("ticket_files", 1), ("user_files", 5)):
        write_snapshot(
            warehouse, name, spark.range(2), records_per_file=records_per_file
        )
    paths = [
        warehouse.current().folders(name)[0] for name in ("ticket_files", "user_files")
    ]
    assert rows(
        refresh_from_files(warehouse, *paths), "outcome", "ticket_rows", "user_rows"
    ) == [("loaded", 2, 2)]


def test_rejects_pairs_with_empty_missing_or_non_utf8_files(warehouse, tmp_path):
    valid_json = json.dumps(TICKETS, indent=2).encode()
    files_by_folder = {
        "ticket files": {
            1: valid_json,
            2: b"",
            3: valid_json,
            4: '[{"id": 4, "subject": "é"}]'.encode("latin-1"),
        },
        "user files": dict.fromkeys(
            [1, 2, 4], json.dumps(USERS, indent=2, ensure_ascii=False).encode()
        ),
    }
    for folder, files in files_by_folder.items():
        (tmp_path / folder).mkdir()
        for pair_id, content in files.items():
            (tmp_path / folder / f"part-{pair_id}.json").write_bytes(content)
    paths = [str(tmp_path / folder) for folder in files_by_folder]

    assert rows(refresh_from_files(warehouse, *paths), "outcome") == [("invalid_json",)]
    assert "tickets" not in warehouse.current()
    report_df = refresh_from_files(warehouse, *paths, pair_pattern=r"part-(\d+)\.json$")
    expected_rejects = [(n, "invalid_json", 0) for n in (2, 3, 4)]
    assert rows(report_df, "pair_id", "outcome", "ticket_rows") == [
        (1, "loaded", 3),
        *expected_rejects,
    ]
    assert rows(warehouse.read("users"), "name") == [("Agent Ø",), (None,)]
