"""Tests for parsing parallelism and column profiling during extraction. All records are synthetic."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from desklake.operators.pages import parse_pages
from desklake.plans import extract
from tests import plain_json
from tests.builders import pages, ticket_page
from tests.support import assert_rows, rows


def test_single_partition_input_is_repartitioned_before_parsing(
    spark, warehouse, monkeypatch
):
    partition_sizes = []

    def parse_pages_spy(pages_df, entity):
        partition_sizes.extend(
            count for _, count in rows(pages_df.groupBy(spark_partition_id()).count())
        )
        return parse_pages(pages_df, entity)

    monkeypatch.setattr(extract, "parse_pages", parse_pages_spy)
    pages_df = pages(
        spark,
        *[(1, n, 200, ticket_page([{"id": n}], last=n == 399)) for n in range(400)]
    )
    with warehouse.release() as release:
        assert (
            extract.extract_tickets(release, pages_df.coalesce(1)).records.count()
            == 400
        )
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 150


def test_column_profile_handles_deep_nesting_and_special_keys(spark, warehouse):
    records = [
        {"a.b": None, "a": {"b": 1}, "c.": {}},
        {"": {"": None}, "empty": {}, "list": [{"x": 1}]},
        {"\ufdd0": {"\ufdd0\ufdd0": 1, "\ufdd0.": None}},
        {"long": plain_json.Number("1" * 1500), "\ufdd0\ufdd0": None},
        {"large": plain_json.Number("1E+400")},
        {},
    ]
    for _ in range(6):
        records += [{"in": record, "beside": None} for record in records[-6:]]
    records += [None, [], "text"]
    body = plain_json.canonical({"users": records, "meta": {"has_more": False}})
    with warehouse.release() as release:
        extract.extract_users(release, pages(spark, (1, 0, 200, body)))

    leaves_per_record = [list(plain_json.leaves(record)) for record in records]
    present_counts = Counter(
        path for leaves in leaves_per_record for path in {path for path, _ in leaves}
    )
    non_null_counts = Counter(
        path
        for leaves in leaves_per_record
        for path in {path for path, value in leaves if value is not None}
    )
    profile_df = warehouse.read("users_columns").select(
        "path", "present", "non_null", "records", "column_count"
    )
    assert_rows(
        profile_df,
        [
            (path, count, non_null_counts[path], len(records), len(present_counts))
            for path, count in present_counts.items()
        ],
    )
