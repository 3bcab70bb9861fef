"""Tests that sketch-based KPIs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import explode, expr

from desklake.kpis import approximate, queries
from desklake.statements import expand_subqueries
from tests.support import get_data_dir, rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_data):
    return awkward_data if request.param == "awkward" else get_data_dir("sf0.1")


def test_percentiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT channel, metric, list(taken ORDER BY taken)
             FROM (SELECT channel, reply, resolution FROM {{live_tickets}})
             UNPIVOT (taken FOR metric IN (reply, resolution))
             GROUP BY ALL"""
    exact = {
        (channel, metric): values
        for channel, metric, values in rows(run_sql(expand_subqueries(sql), data_dir))
    }
    estimated = rows(queries.approx_duration_percentiles(spark, data_dir))
    assert [row[:2] for row in estimated] == list(exact)
    for channel, metric, value_count, *estimates in estimated:
        values = exact[channel, metric]
        assert value_count == len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (q + 0.005) * value_count
            assert bisect_right(values, estimate) >= (q - 0.005) * value_count


def test_requester_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month_start, channel) + 1],
                 month_start, channel, count(*), count(DISTINCT requester_id)
             FROM {{live_tickets}} WHERE requester_id IS NOT NULL AND created_at IS NOT NULL
             GROUP BY CUBE (month_start, channel)"""
    exact = rows(run_sql(expand_subqueries(sql), data_dir))
    estimated = rows(queries.approx_distinct_requesters(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.05, abs=2
    )


def assert_frequency_estimates(estimated, exact_counts):
    total = sum(exact_counts.values())
    reported_tags = {tag for tag, _, _ in estimated}
    assert {
        tag for tag, n in exact_counts.items() if n >= 0.01 * total
    } <= reported_tags
    assert reported_tags <= {
        tag for tag, n in exact_counts.items() if n >= 0.008 * total
    }
    for tag, occurrences, total_occurrences in estimated:
        assert total_occurrences == total
        assert abs(occurrences - exact_counts[tag]) <= 0.002 * total


def test_finds_all_frequent_tags(spark, data_dir):
    sql = "SELECT tag, count(*) FROM (SELECT unnest(list_distinct(tags)) AS tag FROM ticket_feed) GROUP BY tag"
    assert_frequency_estimates(
        rows(queries.approx_frequent_tags(spark, data_dir)),
        dict(rows(run_sql(sql, data_dir))),
    )


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tags_df = spark.range(200_000).select(
        expr("array(string(id), concat('t', int(sqrt(id % 2500))))").alias("tags")
    )
    exact_counts = dict(
        rows(tags_df.select(explode("tags").alias("tag")).groupBy("tag").count())
    )
    assert_frequency_estimates(rows(approximate.frequent_tags(tags_df)), exact_counts)
