"""Batch jobs that run against a data directory.

Each job writes its tables to the warehouse directory ``output`` and returns its main result. By default,
``output`` is a new directory in the cluster's shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, sort_array

from desklake import schemas
from desklake.defaults import EXPORT_START, HISTORY_END, REPORT_TIME
from desklake.functions import json
from desklake.operators import records, versions
from desklake.operators.fact import current_states, ticket_fact
from desklake.operators.pages import page_records
from desklake.operators.tables import build_group_table, project_fields, user_table
from desklake.plans import (
    end_to_end,
    extract,
    full_refresh,
    load,
    logs,
    new_columns,
    reporting,
    staging,
    star,
    update,
)
from desklake.plans.entities import load_entity
from desklake.schemas import Field
from desklake.sources import inputs, snapshots
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Warehouse

MONTHLY_CUTOFFS = (HISTORY_END, datetime(2020, 2, 1), datetime(2020, 3, 1))


def ticket_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each complete ticket export as a deduplicated JSON snapshot and list the records written."""
    with work_scope() as retain, Warehouse(spark, output).release() as release:
        return retain(
            extract.extract_tickets(
                release, inputs.pages(spark, data_dir, "tickets")
            ).records
        )


def user_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user export, even if partial, as a JSON snapshot and list the records written."""
    with work_scope() as retain, Warehouse(spark, output).release() as release:
        return retain(
            extract.extract_users(
                release, inputs.pages(spark, data_dir, "users")
            ).records
        )


def extract_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ticket extract, then the user extract, and return each export's outcome."""
    tickets, users = (
        inputs.pages(spark, data_dir, entity) for entity in ("tickets", "users")
    )
    return extract.run_extract(Warehouse(spark, output), tickets, users)


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_time: int = EXPORT_START,
) -> DataFrame:
    """Extract each ticket export from the previous export's end cursor and list the records with their cursors."""
    return extract.extract_changes(
        Warehouse(spark, output), inputs.pages(spark, data_dir, "tickets"), start_time
    )


def raw_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage all landed responses and return the size and checksum of each stored response."""
    landed = {
        entity: inputs.read_landed_pages(spark, data_dir, entity)
        for entity in ("tickets", "users")
    }
    return staging.stage_pages(Warehouse(spark, output), landed).selectExpr(
        "entity",
        "response_id",
        "export_id",
        "file_name",
        "http_status",
        "bigint(octet_length(body)) AS byte_count",
        "sha2(body, 256) AS checksum",
    )


def canonical_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all landed ticket records as canonical JSON, so they can be compared as text, and read them back."""
    raw = page_records(inputs.pages(spark, data_dir, "tickets"), "tickets")
    lines = snapshots.to_json_lines(
        raw.select("response_id", "pos", json.canonical_json("record").alias("json"))
    )
    stored = Warehouse(spark, output).publish(
        "ticket_records", lines, snapshots.JSON_LINES_LAYOUT
    )
    return snapshots.from_json_lines(
        stored, "response_id bigint, pos int"
    ).withColumnRenamed("json", "record")


def json_snapshot_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's current tickets as JSON snapshot files and read them back as a tickets table."""
    current = versions.latest_version(inputs.ticket_feed(spark, data_dir)).drop(
        "seq", "run_id", "fetched_at"
    )
    files = snapshots.write_snapshot(
        Warehouse(spark, output), "current_tickets_snapshot", current
    )
    return project_fields(
        records.type_records(records.explode_json_arrays(files), "tickets"),
        schemas.TICKET_FIELDS,
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the five tables from the valid snapshot pairs and return each pair's outcome."""
    return full_refresh.refresh_from_pairs(
        Warehouse(spark, output), inputs.snapshot_files(spark, data_dir)
    )


def warehouse_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Load the ticket history, upsert each later batch, and summarize every stored ticket."""
    warehouse = Warehouse(spark, output)
    for batch, changes in enumerate(
        load.split_by_arrival(inputs.ticket_feed(spark, data_dir), cutoffs)
    ):
        load.upsert_tickets(warehouse, changes, batch)

    tables = warehouse.current()
    tags = (
        tables.read("tags")
        .groupBy(col("ticket_id").alias("id"))
        .agg(
            count("*").alias("tag_rows"), sort_array(collect_list("tag")).alias("tags")
        )
    )
    return (
        tables.read("tickets")
        .join(tables.read("via").selectExpr("ticket_id AS id", "channel"), "id")
        .join(
            tables.read("ticket_metrics").selectExpr("owner_id AS id", "replies"), "id"
        )
        .join(
            tables.read(load.STATE_TABLE).selectExpr("ticket_id AS id", "last_batch"),
            "id",
        )
        .join(tags, "id", "left")
        .selectExpr(
            "id",
            "updated_at",
            "status",
            "channel",
            "replies",
            "zeroifnull(tag_rows) AS tag_rows",
            "concat_ws(',', tags) AS tag_list",
            "last_batch",
        )
    )


def users_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HISTORY_END,
) -> DataFrame:
    """Load the users fetched before ``cutoff``, upsert later records, and return each user with its merge action."""
    warehouse = Warehouse(spark, output)
    history, changes = load.split_by_arrival(
        inputs.user_feed(spark, data_dir), [cutoff]
    )
    with warehouse.release() as release:
        load.replace_users(release, versions.latest_users(history))
    actions = load.upsert_users(warehouse, changes).select("id", "action")
    return (
        warehouse.read("users").join(actions, "id", "left").fillna({"action": "kept"})
    )


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HISTORY_END,
) -> DataFrame:
    """Load the pages fetched before ``cutoff``, merge the rest, and return tickets with their requesters."""
    warehouse = Warehouse(spark, output)
    batches = [
        load.split_by_arrival(inputs.pages(spark, data_dir, entity), [cutoff])
        for entity in ("tickets", "users")
    ]
    for ticket_pages, user_pages in zip(*batches):
        update.update_from_pages(warehouse, ticket_pages, user_pages)

    tables = warehouse.current()
    # Materialize so that adaptive query execution can split join partitions skewed by a hot requester key.
    requesters = materialize(
        tables.read("users").selectExpr("id AS requester_id", "name AS requester_name")
    )
    tickets = tables.read("tickets").join(requesters, "requester_id", "left")
    return tickets.select(
        "id", "updated_at", "status", "priority", "requester_id", "requester_name"
    )


def row_count_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the five tables from the feeds and reconcile source and target row counts."""
    feeds = inputs.ticket_feed(spark, data_dir), inputs.user_feed(spark, data_dir)
    return load.load_and_reconcile(Warehouse(spark, output), *feeds)


def audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the audit table with what each refresh run read and changed."""
    feeds = inputs.ticket_feed(spark, data_dir), inputs.user_feed(spark, data_dir)
    return logs.record_audit(Warehouse(spark, output), *feeds)


def checkpoint_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the next export's start cursor and report how safe each past cursor would have been to resume from."""
    return logs.advance_cursor(
        Warehouse(spark, output), inputs.ticket_feed(spark, data_dir)
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema for the current tickets and return its fact table."""
    fact = ticket_fact(inputs.ticket_feed(spark, data_dir))
    users = user_table(versions.latest_users(inputs.user_feed(spark, data_dir)))
    published = star.build_star(
        Warehouse(spark, output), fact, users, inputs.support_groups(spark, data_dir)
    )
    return published.drop(*star.DETAIL_COLUMNS)


def group_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a group dimension with a matching row for every current ticket."""
    tickets = current_states(inputs.ticket_feed(spark, data_dir))
    return Warehouse(spark, output).publish(
        "groups", build_group_table(inputs.support_groups(spark, data_dir), tickets)
    )


def version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each ticket's status, priority, assignee and group history as a slowly changing dimension."""
    attributes = ["status", "priority", "assignee_id", "group_id"]
    history = versions.version_history(inputs.ticket_feed(spark, data_dir), attributes)
    return Warehouse(spark, output).publish("ticket_history", history)


def user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the history of each user's email, name, role and active flag, which the users table overwrites."""
    history = versions.user_history(
        inputs.user_feed(spark, data_dir), ["email", "name", "role", "active"]
    )
    return Warehouse(spark, output).publish("user_history", history)


def pages_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from landed ticket pages to the channel dashboard."""
    return end_to_end.pages_to_dashboard(
        Warehouse(spark, output), inputs.read_landed_pages(spark, data_dir, "tickets")
    )


def warehouse_to_dashboards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Load the snapshot and groups, build the star schema and dashboards, and return all dashboard metrics."""
    warehouse = Warehouse(spark, output)
    groups = inputs.support_groups(spark, data_dir)
    full_refresh.refresh_from_pairs(
        warehouse, inputs.snapshot_files(spark, data_dir), groups=groups
    )
    return reporting.rebuild_reports(
        warehouse, inputs.sla_targets(spark, data_dir), as_of
    )


def column_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fields: Sequence[Field] = schemas.BACKFILL_TICKET_FIELDS,
) -> DataFrame:
    """Load the ticket pages, backfill additional ticket columns from staging, and return their values."""
    warehouse = Warehouse(spark, output)
    end_to_end.load_pages(
        warehouse, inputs.read_landed_pages(spark, data_dir, "tickets")
    )
    new_columns.add_columns(warehouse, fields)

    tables = warehouse.current()
    reject_counts = (
        tables.read(new_columns.REJECTS_TABLE)
        .groupBy("id")
        .agg(count("*").cast("int").alias("bad_values"))
    )
    backfilled = tables.read("tickets").select(
        "id", "updated_at", *[field.name for field in fields]
    )
    return backfilled.join(reject_counts, "id", "left").fillna({"bad_values": 0})


def shred_entity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "shredded_ratings",
    fields: Sequence[Field] = schemas.RATING_FIELDS,
    entity: str = "tickets",
) -> DataFrame:
    """Load the given fields from a snapshot's records into a table. Defaults to satisfaction ratings.

    Shredded tables have one row per record, including duplicates, so they are named differently from the keyed tables.
    """
    raw = records.snapshot_records(inputs.snapshot_files(spark, data_dir), entity)
    return load_entity(Warehouse(spark, output), name, raw, fields)


def shred_tickets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the top-level fields of a snapshot's ticket records."""
    return shred_entity(
        spark, data_dir, output, "shredded_tickets", schemas.TICKET_FIELDS
    )


def shred_ticket_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the metrics (durations, counters and dates) of a snapshot's ticket records."""
    return shred_entity(
        spark, data_dir, output, "shredded_ticket_metrics", schemas.TICKET_METRIC_FIELDS
    )


def shred_via(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the channel, sender and recipient of a snapshot's ticket records."""
    return shred_entity(spark, data_dir, output, "shredded_via", schemas.VIA_FIELDS)


def shred_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a snapshot's user records."""
    return shred_entity(
        spark, data_dir, output, "shredded_users", schemas.USER_FIELDS, entity="users"
    )


def shred_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the tags of a snapshot's ticket records, one per row."""
    raw = records.snapshot_records(inputs.snapshot_files(spark, data_dir), "tickets")
    return Warehouse(spark, output).publish("shredded_tags", records.shred_tags(raw))
