"""Standard data quality reports for a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from desklake.operators import profile
from desklake.operators.fact import current_states, ticket_fact
from desklake.operators.pages import page_records
from desklake.operators.records import (
    RECORD_FIELDS,
    shred_entity,
    snapshot_records,
    union_batches,
)
from desklake.operators.versions import latest_users, latest_version
from desklake.quality import checks, loads
from desklake.schemas import Field
from desklake.sources import inputs


def _union_entities(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for tickets and users, adding a leading ``entity`` column."""
    return union_batches(
        *[
            build_df(entity).select(lit(entity).alias("entity"), "*")
            for entity in RECORD_FIELDS
        ]
    )


def json_validity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshot pairs can be loaded, based on whether both files are valid JSON."""
    return checks.json_validity_gate(inputs.snapshot_files(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate ticket and user ids in a snapshot, with the pair count and first pair of each."""
    pairs = inputs.snapshot_files(spark, data_dir)
    ids = _union_entities(
        lambda entity: shred_entity(
            snapshot_records(pairs, entity), [Field("id", "$.id", "bigint")]
        )
    )
    pair_aggs = [
        count_distinct("pair_id").alias("pairs"),
        F.min("pair_id").alias("first_pair_id"),
    ]
    return checks.primary_key_check(ids, "id", within=["entity"], details=pair_aggs)


def conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot value that cannot be converted to its warehouse column type, with its location."""
    pairs = inputs.snapshot_files(spark, data_dir)
    failures = _union_entities(
        lambda entity: checks.conversion_check(
            snapshot_records(pairs, entity), RECORD_FIELDS[entity]
        )
    )
    return failures.select(
        "pair_id", "entity", "pos", "path", "expected_type", "raw_value"
    )


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export has all its pages and, if not, where pagination breaks."""
    return _union_entities(
        lambda entity: checks.page_chain_check(
            inputs.pages(spark, data_dir, entity), entity
        )
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field the source has sent to detect schema drift, such as new or increasingly empty fields."""
    records = _union_entities(
        lambda entity: page_records(inputs.pages(spark, data_dir, entity), entity)
    )
    return profile.schema_profile(records, by=["entity"])


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much free text in the current tickets and users is truncated to fit column widths."""
    tickets = latest_version(inputs.ticket_feed(spark, data_dir))
    return checks.truncation_report(
        tickets, latest_users(inputs.user_feed(spark, data_dir))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users, groups and tickets that current tickets reference but that were never ingested."""
    targets = {
        "tickets": inputs.ticket_feed(spark, data_dir),
        "users": inputs.user_feed(spark, data_dir),
        "groups": inputs.support_groups(spark, data_dir),
    }
    return checks.orphan_references(current_states(targets["tickets"]), targets)


def plausibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets in the fact table with missing or inconsistent timestamps and durations."""
    return checks.plausibility_check(ticket_fact(inputs.ticket_feed(spark, data_dir)))


def refresh_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each day whether ticket changes reached the warehouse within one refresh cycle."""
    return loads.refresh_lag(inputs.ticket_feed(spark, data_dir))
