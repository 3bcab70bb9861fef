"""Tests that every named query with a SQL definition returns exactly the same results as that SQL."""

import pytest

from desklake.catalog import get_named_queries
from desklake.sources.lookup import BROADCAST_SETTING, RANGE_SETTING
from desklake.statements import get_query_sql
from tests.support import assert_matches_sql, get_data_dir, settings

QUERIES_WITH_SQL = {
    name: query for name, query in get_named_queries().items() if get_query_sql(query)
}
KEY_ORDERED_QUERIES = (
    "version_history",
    "user_history",
    "audit_log",
    "checkpoint_history",
    "backlog_by_status_history",
    "refresh_lag",
    "status_transitions",
    "time_in_status",
    "group_handoffs",
    "agent_peak_load",
    "repeat_contacts",
    "stream_requester_bursts",
    "incremental_extract",
)
KEY_LOOKUP_QUERIES = (
    "warehouse_upsert",
    "users_upsert",
    "stream_cycle_volume",
    "stream_sla_alerts",
)


def check(spark, query_name, data_dir):
    query = QUERIES_WITH_SQL[query_name]
    result = query(spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, get_query_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    check(spark, name, get_data_dir("sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_data, name):
    check(spark, name, awkward_data)


@pytest.mark.parametrize("name", KEY_ORDERED_QUERIES)
def test_matches_sql_with_hot_key_splitting(spark, awkward_data, small_hot_keys, name):
    check(spark, name, awkward_data)


@pytest.mark.parametrize("name", KEY_LOOKUP_QUERIES)
def test_matches_sql_with_batches_too_large_to_broadcast(spark, awkward_data, name):
    with settings(
        spark, {BROADCAST_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        check(spark, name, awkward_data)


@pytest.mark.parametrize(
    "name", ["stream_refresh", "stream_cycle_volume", "stream_requester_bursts"]
)
def test_matches_sql_with_duplicate_deliveries_and_narrow_key_ranges(
    spark, awkward_data, monkeypatch, name
):
    def split_with_duplicate_batch(archive, _boundaries):
        return [
            archive.filter(f"pmod(hash(id, fetched_at), 3) = {batch_index % 3}")
            for batch_index in range(4)
        ]

    monkeypatch.setattr(
        "desklake.streaming.queries.split_by_arrival", split_with_duplicate_batch
    )
    with settings(spark, {RANGE_SETTING: "5"}):
        check(spark, name, awkward_data)
