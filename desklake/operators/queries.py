"""Read-only queries over the raw records and feeds in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from desklake.defaults import EXPORT_START
from desklake.functions.time import timestamp_literal
from desklake.operators import records, tables, versions
from desklake.operators.pages import page_records
from desklake.plans.logs import read_cursor
from desklake.schemas import Field
from desklake.sources import inputs
from desklake.sources.warehouse import Warehouse

LOOKUP_PATHS = (
    "$.subject",
    "$.tags",
    "$.custom_fields[0].value",
    "$.via.source.from",
    "$.metric_set.reply_time_in_minutes.calendar",
    "$.satisfaction_rating",
)

# The date the source added the locale field to its user schema.
LOCALE_ADDED = datetime(2019, 8, 1)


def json_path_lookup(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = LOOKUP_PATHS
) -> DataFrame:
    """Look up JSON paths in each snapshot ticket record, including paths outside the warehouse schema."""
    return records.lookup_paths(
        records.snapshot_records(inputs.snapshot_files(spark, data_dir), "tickets"),
        paths,
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union user records from three sources with different schemas: old pages, new pages and the feed."""
    pages = inputs.pages(spark, data_dir, "users")
    has_old_schema = col("fetched_at") < timestamp_literal(LOCALE_ADDED)
    fields = [
        Field("id", "$.id", "bigint"),
        Field("name", "$.name"),
        Field("role", "$.role"),
        Field("organization_id", "$.organization_id", "bigint"),
    ]

    def extract_users(
        batch_pages: DataFrame, batch_fields: Sequence[Field]
    ) -> DataFrame:
        raw_records = page_records(batch_pages, "users").select("record")
        return records.shred_entity(raw_records, batch_fields).drop("malformed")

    batches = {
        "old_pages": extract_users(pages.filter(has_old_schema), fields),
        "new_pages": extract_users(
            pages.filter(~has_old_schema), [*fields, Field("locale", "$.locale")]
        ),
        "feed": inputs.user_feed(spark, data_dir).select(
            "run_id", "id", "name", "role"
        ),
    }
    return records.union_batches(
        *[df.select(lit(name).alias("batch"), "*") for name, df in batches.items()]
    )


def changed_since(
    spark: SparkSession,
    data_dir: str,
    start_time: int = EXPORT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the records an incremental export would contain, from ``start_time`` in epoch seconds.

    If ``warehouse`` is given, its stored cursor takes precedence over ``start_time``.
    """
    if warehouse:
        _, start_time = read_cursor(Warehouse(spark, warehouse), start_time)
    changes = versions.changed_since(inputs.ticket_feed(spark, data_dir), start_time)
    return changes.select(
        "seq", "id", "created_at", "updated_at", "generated_timestamp", "status"
    )


def dedup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record received for each ticket version, with its delivery count."""
    columns = [
        "id",
        "updated_at",
        "seq",
        "run_id",
        "generated_timestamp",
        "status",
        "priority",
    ]
    return versions.dedup_versions(inputs.ticket_feed(spark, data_dir).select(*columns))


def warehouse_replay(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2019, 10, 1)
) -> DataFrame:
    """Show how late-arriving records change the ticket states reported as of ``cutoff``."""
    return versions.replay_at(inputs.ticket_feed(spark, data_dir), cutoff)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``tickets`` table from each ticket's latest version in the feed, including deleted tickets."""
    return tables.build_ticket_tables(
        versions.latest_version(inputs.ticket_feed(spark, data_dir))
    )["tickets"]


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``tags`` table, with one row per tag of each ticket's latest version in the feed."""
    return tables.explode_tags(
        versions.latest_version(inputs.ticket_feed(spark, data_dir))
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ticket feed's nested fields into top-level columns, for tools that cannot read structs."""
    return records.flatten_records(inputs.ticket_feed(spark, data_dir), sep="_")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the feeds would write to each of the five tables."""
    ticket_tables = tables.build_ticket_tables(
        versions.latest_version(inputs.ticket_feed(spark, data_dir))
    )
    return tables.row_counts(
        {
            **ticket_tables,
            "users": versions.latest_users(inputs.user_feed(spark, data_dir)),
        }
    )
