"""Tests for reading page files and snapshot files. The corrupt files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, every, substring_index, url_decode

from desklake.functions.json import canonical_json, json_path_value, with_document
from desklake.operators.records import explode_json_arrays
from desklake.plans.extract import run_extract
from desklake.plans.full_refresh import refresh_from_files
from desklake.plans.update import update_from_pages
from desklake.sources import files
from desklake.sources.files import read_page_files, split_documents
from tests.builders import ticket_page, user_page, write
from tests.support import assert_rows, rows, settings

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "997"}


def test_split_read_returns_all_elements_in_order(spark, tmp_path):
    elements = [
        None,
        *[
            {"id": n, "text": "é\n  {" * (n % 7), "fields": [{"a": [{}]}]}
            for n in range(150)
        ],
        7,
        {},
        [],
    ]
    (tmp_path / "tickets.json").write_text(
        json.dumps(elements, indent=2, ensure_ascii=False), "utf-8", newline="\r\n"
    )
    with settings(spark, SMALL_SPLITS):
        documents_df = split_documents(spark, str(tmp_path))
    assert len(documents_df.inputFiles()) > 10
    records_df = (
        explode_json_arrays(documents_df)
        .select("file", "pos", canonical_json("record"))
        .orderBy("file", "pos")
    )
    assert [json.loads(text) for _, _, text in records_df.collect()] == elements


def test_split_read_detects_corruption_anywhere_in_file(spark, tmp_path):
    base_json = json.dumps([{"id": 1}, {"id": 2}, {"id": 3}], indent=2)
    valid_texts = [base_json, base_json + "\n", "[]", '[{"id": 1}]', '{\n  "id": 1\n}']
    corrupt_texts = [base_json[:length] for length in range(len(base_json))]
    corrupt_texts += [
        base_json + suffix
        for suffix in (" x", ",", "\n  {", '\n  {"id": 4}]', ',\n  {"id": 4}]')
    ]
    corrupt_texts += [
        base_json.replace(old, new, 1)
        for old, new in [(",", ""), (",", ",,"), ("[", "[,"), ("[", ""), ("[", "[[")]
    ]
    for index, text in enumerate(valid_texts + corrupt_texts):
        (tmp_path / f"{index}.json").write_text(text)

    chunks_df = with_document(split_documents(spark, str(tmp_path)), "text")
    file_validity_df = chunks_df.groupBy(substring_index("file", "#", 1)).agg(
        every(col("document").isNotNull())
    )
    validity_by_text = {
        (valid_texts + corrupt_texts)[int(Path(file).stem)]: is_valid
        for file, is_valid in rows(file_validity_df)
    }
    assert validity_by_text == dict.fromkeys(valid_texts, True) | dict.fromkeys(
        corrupt_texts, False
    )


def test_split_refresh_keeps_first_occurrence_of_duplicate_version(
    spark, tmp_path, warehouse
):
    duplicates = [{"id": n % 2, "subject": f"copy {n}"} for n in range(100)]
    (tmp_path / "tickets-3.json").write_text(json.dumps(duplicates, indent=2))
    (tmp_path / "users-3.json").write_text("[]")
    paths = str(tmp_path / "tickets-3.json"), str(tmp_path / "users-3.json")
    with settings(spark, SMALL_SPLITS):
        report_df = refresh_from_files(
            warehouse, *paths, pair_pattern=r"(\d+)\.json$", split=True
        )
    assert rows(report_df, "pair_id", "outcome") == [(3, "loaded")]
    assert rows(warehouse.read("tickets"), "id", "subject") == [
        (0, "copy 0"),
        (1, "copy 1"),
    ]


def make_ticket_page(*ids):
    return ticket_page(
        [
            {
                "id": n,
                "updated_at": "2020-01-01T00:00:00Z",
                "metric_set": {"replies": n},
            }
            for n in ids
        ],
        True,
    )


def test_each_folder_gets_unique_export_id(spark, tmp_path):
    export_id_by_folder = {
        "2020-01-15": 20200115,
        "2020-02-15": 20200215,
        "2020/03/15": 20200315,
        "202001011200": 202001011200,
    }
    export_id_by_folder |= {"export-7": 7, ".": 0, "east15": None, "west15": None}
    for ticket_id, folder in enumerate(export_id_by_folder):
        write(tmp_path / folder / "page-0.json", make_ticket_page(ticket_id))
    records_df = files.ticket_pages_scan(spark, str(tmp_path))
    indexed_df = records_df.select(
        json_path_value("record", "$.metric_set.replies"), "export_id"
    )
    export_ids = [export_id for _, export_id in rows(indexed_df)]
    assert export_ids[:-2] == list(export_id_by_folder.values())[:-2] and len(
        set(export_ids)
    ) == len(export_id_by_folder)
    write(tmp_path / "007/page-1.json", make_ticket_page())
    with pytest.raises(ValueError, match="same export"):
        read_page_files(spark, str(tmp_path))


def test_update_ingests_dated_exports_and_overwritten_pages(spark, tmp_path, warehouse):
    user_pages_df = read_page_files(
        spark, write(tmp_path / "users/page-0.json", user_page([], last=True))
    )
    for ticket_id, export_date in enumerate(["2020-01-15", "2020-02-15", "2020-02-15"]):
        write(tmp_path / export_date / "page-0.json", make_ticket_page(ticket_id))
        update_from_pages(
            warehouse,
            read_page_files(spark, str(tmp_path / export_date)),
            user_pages_df,
        )
    assert rows(warehouse.read("tickets"), "id") == [(0,), (1,), (2,)]
    assert warehouse.read("user_feed_pages").count() == 1


def test_retry_supersedes_truncated_page(spark, tmp_path, warehouse):
    for entity, body in (
        ("tickets", make_ticket_page(1, 2)),
        ("users", user_page([{"id": 5}], last=True)),
    ):
        write(tmp_path / entity / "3/page-0.json", body[:-9])
        write(tmp_path / entity / "3/page-0.retry.json", body)
    page_dfs = [
        read_page_files(spark, str(tmp_path / entity))
        for entity in ("tickets", "users")
    ]
    assert rows(run_extract(warehouse, *page_dfs)) == [(3, "complete", 2, 1)]
    users_df = files.user_pages_scan(spark, str(tmp_path / "users"))
    assert rows(
        users_df.select("export_id", "page_no", "pos", canonical_json("record"))
    ) == [(3, 0, 0, '{"id":5}')]


def test_explodes_array_files_and_reads_empty_file_as_null(spark, tmp_path):
    file_contents = {
        "a.json": '[\n  {"id": 1},\n  null\n]',
        "b/c.json": "[2.50]",
        "cut.json": "[3",
        "no bytes.json": "",
    }
    for relative_path, text in file_contents.items():
        write(tmp_path / relative_path, text)
    relative_path = url_decode(substring_index("file", f"{tmp_path}/", -1))
    records_df = files.json_array_scan(spark, str(tmp_path)).select(
        relative_path, "pos", canonical_json("record")
    )
    assert rows(records_df) == [
        ("a.json", 0, '{"id":1}'),
        ("a.json", 1, "null"),
        ("b/c.json", 0, "2.50"),
    ]
    assert_rows(
        files.read_documents(spark, str(tmp_path)).select(relative_path, "text"),
        [(k, v or None) for k, v in file_contents.items()],
    )
