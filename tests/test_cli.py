"""End-to-end CLI tests, from input files to printed output. The truncated file is synthetic."""

import json

import pytest

from desklake.cli import main
from tests.builders import ticket, ticket_feed, ticket_page, user_page, write
from tests.support import get_data_dir, rows


def test_lists_and_runs_queries_by_name(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "kpi_backlog_aging" in capsys.readouterr().out
    command = ["run", "kpi_backlog_aging", "--data", get_data_dir("sf0.001")]
    assert (
        main([*command, "--as-of", "2000-01-01", "--save", str(tmp_path / "aging")])
        == 0
    )
    assert set(rows(spark.read.parquet(str(tmp_path / "aging")), "bucket")) == {
        ("unknown",)
    }
    assert (
        main(
            [
                "run",
                "changed_since",
                *command[2:],
                "--set",
                "start_time",
                str(2**40),
                "--rows",
                "1",
            ]
        )
        == 0
    )
    assert "only showing" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no output"):
        main([*command, "--output", str(tmp_path)])


def test_extract_writes_snapshots_and_refresh_loads_tables(
    spark, tmp_path, warehouse, capsys
):
    write(
        tmp_path / "tickets/7/page-0.json",
        ticket_page([{"id": 1, "subject": "Drucker"}], last=False),
    )
    write(
        tmp_path / "tickets/7/page-1.json",
        ticket_page([{"id": 1}, {"id": 2}], last=True),
    )
    write(tmp_path / "users/7/page-0.json", user_page([{"id": 5}], last=True))
    output_args = ["--output", warehouse.root]
    assert (
        main(
            [
                "extract",
                "--tickets",
                str(tmp_path / "tickets"),
                "--users",
                str(tmp_path / "users"),
                *output_args,
            ]
        )
        == 0
    )

    (tickets_path,), (users_path,) = (
        warehouse.read(f"{entity}_snapshot").inputFiles()
        for entity in ("tickets", "users")
    )
    assert main(["refresh", "--export", "7", *output_args]) == 0
    assert rows(warehouse.read("tickets"), "id") == [(1,), (2,)]
    assert (
        main(
            ["refresh", "--tickets", tickets_path, "--users", users_path, *output_args]
        )
        == 0
    )
    assert (
        main(
            [
                "refresh",
                "--tickets",
                write(tmp_path / "cut.json", "[{"),
                "--users",
                users_path,
                *output_args,
            ]
        )
        == 1
    )
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                "SELECT count(*) || max(subject) FROM tickets",
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert "2Drucker" in capsys.readouterr().out


def test_update_builds_dashboards_from_page_files(spark, tmp_path, warehouse, capsys):
    record = {
        "id": 1,
        "updated_at": "2020-01-01T00:00:00Z",
        "group_id": 4,
        "generated_timestamp": 77,
    }
    write(tmp_path / "tickets/page-0.json", ticket_page([record], last=True))
    write(tmp_path / "users/page-0.json", user_page([], last=True))
    path_args = [
        "--output",
        warehouse.root,
        "--tickets",
        str(tmp_path / "tickets"),
        "--users",
        str(tmp_path / "users"),
    ]
    groups_path = write(tmp_path / "groups.json", '[{"id": 4, "name": "Desk"}]')
    targets_path = write(
        tmp_path / "targets.json",
        '[{"priority": "urgent", "reply_target": 60, "resolution_target": 90}]',
    )
    assert (
        main(["update", *path_args, "--groups", groups_path, "--targets", targets_path])
        == 0
    )
    assert (
        rows(warehouse.read("tickets"), "id")
        == rows(warehouse.read("fact_ticket"), "ticket_id")
        == [(1,)]
    )
    assert rows(warehouse.read("view_efficiency"), "group_name", "tickets") == [
        ("Desk", 1)
    ]

    capsys.readouterr()
    assert main(["changes", *path_args[:4], "--start-time", "0"]) == 0
    assert main(["folders", "tickets", "--warehouse", warehouse.root]) == 0
    cursor, folder = capsys.readouterr().out.splitlines()
    assert cursor == "77" and rows(spark.read.parquet(folder), "id") == [(1,)]


def test_adds_entity_from_column_definition_file(spark, tmp_path, warehouse):
    columns = [
        {"name": "brand", "path": "$.id", "type": "bigint"},
        {"name": "code", "path": "$.name", "width": 2},
    ]
    options = [
        "--columns",
        write(tmp_path / "columns.json", json.dumps(columns)),
        "--output",
        warehouse.root,
    ]
    brands_path = write(tmp_path / "brands.json", '[{"id": 3, "name": "East"}]')
    assert main(["entity", "brands", "--files", brands_path, *options]) == 0
    assert rows(warehouse.read("brands"), "brand", "code") == [(3, "Ea")]


def test_follow_ingests_inbox_files(spark, tmp_path, warehouse):
    ticket_feed(spark, ticket(1, 1, "2020-01-01")).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        main(
            [
                "follow",
                "--inbox",
                str(tmp_path / "inbox"),
                "--output",
                warehouse.root,
                "--once",
            ]
        )
        == 0
    )
    assert rows(warehouse.read("tickets"), "id") == [(1,)]
