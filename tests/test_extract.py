"""Tests for the flow from raw API pages to staging, snapshots and a dashboard. Error responses are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name

from desklake.operators.queries import changed_since
from desklake.plans import end_to_end, extract, new_columns
from desklake.plans.full_refresh import refresh_from_export
from desklake.plans.load import upsert_tickets
from desklake.plans.logs import read_cursor
from desklake.plans.staging import stage_pages, read_staged_pages
from desklake.schemas import BACKFILL_TICKET_FIELDS, Field
from desklake.sources import folders
from desklake.sources.warehouse import Warehouse
from tests.builders import pages, ticket, ticket_feed, ticket_page, user_page
from tests.support import assert_rows, rows

NEW_TICKET = {
    "updated_at": "2020-01-01T00:00:00Z",
    "id": 1,
    "status": "new",
    "extra": {"z": None, "a": {}},
}
SOLVED = {
    "id": 1,
    "updated_at": "2020-01-02T00:00:00Z",
    "status": "Solved",
    "via": {"channel": "Web"},
}
USER = {"id": 9, "name": "Zoë", "photo": None}


def read_snapshots(warehouse, entity):
    """Return the entity's snapshot records, keyed by export ID."""
    records_by_export = {}
    for export_id, text in rows(
        warehouse.read(f"{entity}_snapshot"), "export_id", "value"
    ):
        records_by_export.setdefault(export_id, []).extend(json.loads(text))
    return records_by_export


def test_extract_handles_complete_partial_and_failed_exports(spark, warehouse):
    tickets = pages(
        spark,
        (1, 0, 429, '{"error": "slow down"}'),
        (1, 0, 200, ticket_page([NEW_TICKET], last=False)),
        (1, 1, 200, ticket_page([{**NEW_TICKET, "status": "copy"}, SOLVED], last=True)),
        (1, 2, 200, ticket_page([{"id": "past the end"}], last=True)),
        (2, 0, 200, ticket_page([NEW_TICKET], last=False)),
        (3, 0, 200, ticket_page([], last=True)),
        (4, 0, 200, ticket_page([NEW_TICKET], last=True)),
    )
    users = pages(
        spark,
        (1, 0, 200, user_page([USER, USER], last=True)),
        (2, 0, 200, user_page([USER], last=True)),
        (3, 0, 200, user_page([USER], last=False)),
        (3, 1, 503, "<html>"),
        (4, 0, 401, None),
        (5, 0, 200, user_page([USER], last=True)),
    )
    assert rows(extract.run_extract(warehouse, tickets, users)) == [
        (1, "complete", 2, 2),
        (2, "tickets_failed", None, None),
        (3, "users_partial", 0, 1),
        (4, "users_failed", 1, None),
        (5, "tickets_failed", None, None),
    ]
    assert read_snapshots(warehouse, "tickets") == {
        1: [NEW_TICKET, SOLVED],
        3: [],
        4: [NEW_TICKET],
    }
    assert read_snapshots(warehouse, "users") == {1: [USER, USER], 3: [USER]}

    files = {
        Path(urlparse(file).path)
        for file in warehouse.read("users_snapshot").inputFiles()
    }
    text_by_partition = {file.parent.name: file.read_text("utf-8") for file in files}
    assert text_by_partition["export_id=3"] == '[{"id":9,"name":"Zoë","photo":null}]\n'
    columns_df = warehouse.read("tickets_columns").filter("export_id = 1")
    assert rows(columns_df, "path", "records", "column_count") == [
        (path, 2, 5)
        for path in ("extra.z", "id", "status", "updated_at", "via.channel")
    ]


def test_rerun_overwrites_snapshots_but_preserves_users_on_fetch_failure(
    spark, warehouse
):
    def run(records, user_status):
        tickets = pages(spark, (1, 0, 200, ticket_page(records, last=True)))
        extract.run_extract(
            warehouse,
            tickets,
            pages(spark, (1, 0, user_status, user_page([USER], last=True))),
        )

    run([NEW_TICKET, SOLVED], user_status=200)
    run([SOLVED], user_status=500)
    assert read_snapshots(warehouse, "tickets") == {1: [SOLVED]}
    assert read_snapshots(warehouse, "users") == {1: [USER]}
    assert rows(warehouse.read("extract_runs")) == [(1, "users_failed", 1, None)]
    (folder,) = warehouse.current().folders("tickets_snapshot")
    assert rows(warehouse.read("tickets_exports"), "folder") == [(folder,)]
    assert [
        json.loads(file.read_text("utf-8")) for file in Path(folder).glob("part-*")
    ] == [[SOLVED]]


def test_incremental_extract_resumes_from_stored_cursor(spark, warehouse, tmp_path):
    def make_change(ticket_id, timestamp):
        return {"id": ticket_id, "generated_timestamp": timestamp, "note": None}

    responses = [
        (
            1,
            0,
            200,
            ticket_page(
                [
                    make_change(1, 99),
                    make_change(2, 100),
                    make_change(3, "300"),
                    make_change(3, 310),
                ],
                last=True,
            ),
        ),
        (
            2,
            0,
            200,
            ticket_page(
                [
                    make_change(4, 309),
                    make_change(5, 310),
                    make_change(6, "x"),
                    make_change(7, None),
                ],
                last=False,
            ),
        ),
        (2, 1, 200, ticket_page([make_change(4, 400)], last=True)),
        (3, 0, 200, ticket_page([make_change(8, 999)], last=False)),
    ]
    extract.extract_changes(warehouse, pages(spark, *responses[:2]), start=100)
    assert read_cursor(warehouse) == (1, 310)
    changes_df = extract.extract_changes(warehouse, pages(spark, *responses), start=0)
    expected_cursors = [
        ("2", 100, 310),
        ("3", 100, 310),
        ("4", 310, 400),
        ("5", 310, 400),
    ]
    assert rows(changes_df, "id", "start_cursor", "end_cursor") == expected_cursors
    assert read_snapshots(warehouse, "changes") == {
        1: [make_change(2, 100), make_change(3, "300")],
        2: [make_change(5, 310), make_change(4, 400)],
    }
    expected_reasons = [
        (1, "late"),
        (2, "late"),
        (2, "malformed_timestamp"),
        (2, "no_timestamp"),
    ]
    assert (
        rows(warehouse.read("changes_set_aside"), "export_id", "reason")
        == expected_reasons
    )
    report = rows(
        warehouse.read("changes_exports"),
        "export_id",
        "complete",
        "end_cursor",
        "records",
        "set_aside",
    )
    assert report == [(1, True, 310, 2, 1), (2, True, 400, 2, 3), (3, False, 400, 0, 0)]

    feed = ticket_feed(
        spark, *[ticket(n, n, "2020-01-01", generated_timestamp=n) for n in (399, 400)]
    )
    feed.write.parquet(str(tmp_path / "ticket_feed.parquet"))
    assert rows(
        changed_since(spark, str(tmp_path), warehouse=warehouse.root), "id"
    ) == [(400,)]


def test_add_columns_backfills_from_stored_records_and_preserves_existing_columns(
    spark, warehouse
):
    def with_rating(record, score, **rating):
        return {**record, "satisfaction_rating": {"score": score, **rating}}

    records = [
        with_rating(NEW_TICKET, "old"),
        with_rating(SOLVED, "s" * 60),
        with_rating(SOLVED, "copy"),
        with_rating({**NEW_TICKET, "id": 2}, {}, rated_at="x"),
    ]
    end_to_end.load_pages(
        warehouse, pages(spark, (1, 0, 200, ticket_page(records, last=True)))
    )
    original_df = warehouse.read("tickets")
    for _ in range(2):
        new_columns.add_columns(warehouse, BACKFILL_TICKET_FIELDS)
        assert rows(warehouse.read("tickets"), *original_df.columns) == rows(
            original_df
        )
        assert rows(warehouse.read("tickets"), "id", "rating_score", "rated_at") == [
            (1, "s" * 50, None),
            (2, None, None),
        ]
        assert rows(warehouse.read(new_columns.REJECTS_TABLE)) == [
            (2, "satisfaction_rating.rated_at", "timestamp", "x")
        ]
    with pytest.raises(ValueError, match="own status"):
        new_columns.add_columns(warehouse, [Field("Status", "$.other")])

    upsert_tickets(warehouse, ticket_feed(spark, ticket(1, 3, "2020-01-01")), batch=1)
    assert rows(warehouse.read("tickets"), "id", "rating_score") == [
        (1, "s" * 50),
        (2, None),
        (3, None),
    ]


def test_full_refresh_skips_partial_users_snapshot(spark, warehouse):
    tickets = pages(spark, (1, 0, 200, ticket_page([NEW_TICKET], last=True)))
    extract.run_extract(
        warehouse, tickets, pages(spark, (1, 0, 200, user_page([USER], last=False)))
    )
    refresh_from_export(warehouse, export_id=1)
    assert "users" not in warehouse.current()


def test_large_export_is_split_across_files(spark, warehouse):
    page_count = 3 * extract.PAGES_PER_FILE
    raw_pages = pages(
        spark,
        *[
            (1, n, 200, ticket_page([{"id": n}], last=n == page_count - 1))
            for n in range(page_count)
        ],
    )
    with warehouse.release() as release:
        extract.extract_tickets(release, raw_pages)
    assert len(warehouse.read("tickets_snapshot").inputFiles()) == 3
    assert sorted(
        record["id"] for record in read_snapshots(warehouse, "tickets")[1]
    ) == list(range(page_count))


def test_snapshot_writes_produce_one_file_and_are_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, f"file://{tmp_path}/odd é name")
    tickets = pages(
        spark, *[(n, 0, 200, ticket_page([NEW_TICKET], last=True)) for n in (-1, 2)]
    )
    users = pages(spark, *[(n, 0, 200, user_page([USER], last=True)) for n in (-1, 2)])
    extract.run_extract(warehouse, tickets, users)
    for entity, record in (("tickets", NEW_TICKET), ("users", USER)):
        assert read_snapshots(warehouse, entity) == {-1: [record], 2: [record]}
        partition_dirs = (tmp_path / "odd é name" / f"{entity}_snapshot").glob(
            "*/export_id=*"
        )
        assert [len(list(folder.iterdir())) for folder in partition_dirs] == [1, 1]

    text_rows = [(1, "[]"), (1, "[]"), (1, '["é"]'), (None, "[0]")]
    for input_rows in (text_rows, text_rows[::-1]):
        documents = spark.createDataFrame(
            input_rows, "part int, value string"
        ).coalesce(1)
        folders.write_text_files(documents, str(tmp_path / "texts"), "part")
        assert_rows(
            spark.read.text(str(tmp_path / "texts")).select("part", "value"), text_rows
        )


def test_snapshot_writes_support_hadoop_only_filesystems(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://lake/data/warehouse")
    with warehouse.release() as release:
        extract.extract_tickets(
            release, pages(spark, (1, 0, 200, ticket_page([NEW_TICKET], last=True)))
        )
    assert read_snapshots(warehouse, "tickets") == {1: [NEW_TICKET]}


def test_staging_preserves_raw_bodies_without_duplicates(spark, warehouse):
    first_batch = pages(
        spark, (1, 0, 500, None), (1, 0, 200, ""), (-1, 0, 200, " é\r\n\x00")
    )
    second_batch = pages(spark, (40, 0, 200, "{}"), first_id=3)
    stage_pages(warehouse, {"tickets": first_batch})
    stage_pages(
        warehouse, {"tickets": first_batch.union(second_batch), "users": second_batch}
    )
    assert rows(read_staged_pages(warehouse, "tickets")) == rows(
        first_batch.union(second_batch)
    )
    assert rows(read_staged_pages(warehouse, "tickets", export_id=-1)) == rows(
        first_batch.filter("export_id = -1")
    )
    staged_user_pages = read_staged_pages(warehouse, "users", export_id=40)
    assert (
        "/export_block=32/entity=users/"
        in staged_user_pages.select(input_file_name()).first()[0]
    )


def test_pipeline_quarantines_invalid_records_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    invalid_records = [
        {"id": None, "updated_at": NEW_TICKET["updated_at"]},
        {"id": 2},
        {**NEW_TICKET, "id": 3, "due_at": "soon"},
    ]
    raw_pages = pages(
        spark,
        (
            1,
            0,
            200,
            ticket_page(
                [NEW_TICKET, {**SOLVED, "tags": ["a", None]}, *invalid_records],
                last=True,
            ),
        ),
        (2, 0, 200, ticket_page([{**NEW_TICKET, "id": 4}], last=False)),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(end_to_end, "channel_mix", lambda fact: 1 / 0)
        end_to_end.pages_to_dashboard(warehouse, raw_pages)
    assert warehouse.current().names() == ["raw_pages", "run_log"]
    assert rows(warehouse.read("run_log"), "job", "outcome") == [
        ("pages_to_dashboard", "failed")
    ]

    assert rows(end_to_end.pages_to_dashboard(warehouse, raw_pages)) == [
        ("web", 1, 1, None, None)
    ]
    assert warehouse.read("raw_pages").count() == 2
    assert rows(
        warehouse.read("skipped_exports"), "export_id", "first_absent_page"
    ) == [(2, 1)]
    quarantined = rows(warehouse.read("quarantine"), "pos", "reason")
    assert quarantined == [
        (2, "null_id"),
        (3, "null_updated_at"),
        (4, "malformed_value"),
    ]
    expected_counts = {
        "tickets": 1,
        "ticket_metrics": 1,
        "via": 1,
        "tags": 2,
        "skipped_exports": 1,
        "quarantine": 3,
    }
    run_log_df = warehouse.read("run_log").filter("outcome = 'loaded'")
    assert_rows(
        run_log_df.select("table_name", "row_count"), list(expected_counts.items())
    )
