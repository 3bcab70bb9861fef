"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import inspect
import re

import pytest
from pyspark.sql.functions import expr

from desklake import schemas
from desklake.catalog import get_named_queries
from desklake.defaults import REPORT_TIME
from desklake.kpis.dashboards import build_dashboards
from desklake.operators.fact import ticket_fact
from desklake.operators.pages import page_records
from desklake.operators.records import (
    shred_entity,
    shred_tags,
    snapshot_records,
    type_records,
)
from desklake.operators.tables import build_ticket_tables
from desklake.plans.star import with_names
from desklake.sources import inputs
from desklake.sources.scratch import materialize
from tests.support import get_data_dir, settings

QUERIES = get_named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "output" not in inspect.signature(query).parameters
]


@pytest.fixture
def plan(spark, capsys):
    def get_plan_text(df):
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "5000",
                "spark.sql.debug.maxToStringFields": "500",
            },
        ):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan_text


def get_scanned_feed_fields(plan_text):
    """Return the names of the leaf fields that a plan reads from the ticket feed."""
    read_schemas = re.findall(r"ticket_feed.*ReadSchema: (.*)", plan_text)
    return [
        field
        for schema in read_schemas
        for field in re.findall(r"(\w+):(?!struct)", schema)
    ]


def named(spark, query_name):
    return QUERIES[query_name](spark, get_data_dir("sf0.001"))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_cross_joins_full_struct_scans_and_python_udfs(spark, plan, name):
    plan_text = plan(named(spark, name))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_text)
    # The only Python UDF allowed is the fallback validator for JSON documents that Spark fails to parse.
    assert plan_text.count("EvalPython") == len(
        re.findall(r"EvalPython \[check\(CASE WHEN \(isnull\(document", plan_text)
    )
    assert len(get_scanned_feed_fields(plan_text)) <= 13 or name in (
        "latest_version",
        "flatten_records",
        "plausibility_check",
    )


def test_report_prunes_nested_fields_and_deduplicates_versions_before_shuffle(
    spark, plan
):
    plan_text = plan(named(spark, "kpi_sla_breaches"))
    assert re.search(
        r"Exchange hashpartitioning\(ticket_id.*\n.*WindowGroupLimit.*Partial",
        plan_text,
    )
    assert set(get_scanned_feed_fields(plan_text)) == {
        "seq",
        "id",
        "created_at",
        "updated_at",
        "priority",
        "status",
        "calendar",
    }


def test_dashboards_prune_nested_fields(spark, plan):
    data_dir = get_data_dir("sf0.001")
    fact_df = ticket_fact(inputs.ticket_feed(spark, data_dir))
    policy_df = inputs.sla_targets(spark, data_dir)
    groups_df = inputs.support_groups(spark, data_dir)
    for df in build_dashboards(fact_df, policy_df, groups_df, REPORT_TIME).values():
        assert len(get_scanned_feed_fields(plan(df))) <= 11


def test_time_in_status_uses_one_shuffle_for_typical_tickets(spark, plan):
    assert plan(named(spark, "time_in_status")).count("Exchange") == 1


def test_start_time_filter_is_pushed_down(spark, plan):
    assert "GreaterThanOrEqual(generated_timestamp,1546300800)" in plan(
        named(spark, "changed_since")
    )


def test_documents_are_parsed_once_and_shredded_without_shuffle(spark, plan):
    data_dir = get_data_dir("sf0.001")
    raw_df = snapshot_records(
        spark.read.parquet(f"{data_dir}/snapshot_files.parquet"), "tickets"
    )
    typed_df = type_records(
        page_records(spark.read.parquet(f"{data_dir}/ticket_pages.parquet"), "tickets"),
        "tickets",
    )
    for df in (
        shred_entity(raw_df, schemas.TICKET_FIELDS),
        shred_tags(raw_df),
        *build_ticket_tables(typed_df).values(),
    ):
        plan_text = plan(df)
        assert plan_text.count("parseJson") == 1
        assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["json_validity_gate", "primary_key_check", "conversion_check", "page_chain_check"],
)
def test_checks_parse_each_input_once(spark, plan, name):
    assert plan(named(spark, name)).count("parseJson") == 2


def test_skewed_requester_key_uses_skew_join_without_broadcast(spark, plan):
    data_dir = get_data_dir("sf0.1")
    fact_df = ticket_fact(inputs.ticket_feed(spark, data_dir))
    fact_df = materialize(
        fact_df.withColumn(
            "requester_id", expr("IF(ticket_id % 3 = 0, 1, ticket_id)")
        ).repartition(8)
    )
    users_df = materialize(spark.range(100).selectExpr("id", "string(id) AS name"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_join_conf):
        joined_df = with_names(
            fact_df, users_df, inputs.support_groups(spark, data_dir)
        )
        joined_df.collect()
        assert re.search(r"Join\(skew=true\) \[requester_id", plan(joined_df))
