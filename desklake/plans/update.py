"""Incremental update: append the records of new pages to the feeds, then merge them into the tables.

A merge never deletes records, so every usable page is processed even if its export is incomplete. The job
also maintains ``<feed>_pages``, which tracks processed responses, and ``<feed>_quarantine`` for each feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from desklake.operators.pages import explode_pages, parse_pages
from desklake.operators.records import quarantine_reason, type_records
from desklake.operators.sequences import with_global_measures, sum_before
from desklake.plans.load import merge_tickets, merge_users
from desklake.plans.logs import job_run, log_run
from desklake.plans.staging import EXPORT_LAYOUT
from desklake.schemas import TICKET_FEED_SCHEMA, USER_FEED_SCHEMA
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Release, Warehouse

JOB_NAME = "update"
FEEDS = {
    "tickets": ("ticket_feed", TICKET_FEED_SCHEMA),
    "users": ("user_feed", USER_FEED_SCHEMA),
}
_RESPONSE_KEY = ("export_id", "response_id")


def append_to_feed(release: Release, pages: DataFrame, entity: str) -> DataFrame:
    """Append the valid records of unprocessed responses to an entity's feed, and return them.

    ``seq`` numbers all records in arrival order, continuing from previous runs. ``run_id`` is the export id.
    """
    feed_table, schema = FEEDS[entity]
    processed_table = f"{feed_table}_pages"
    pages = release.missing_from(processed_table, pages, _RESPONSE_KEY)
    seq_offset = (
        release.read(processed_table).selectExpr("zeroifnull(sum(records))").first()[0]
        if processed_table in release
        else 0
    )

    parsed = materialize(
        type_records(explode_pages(parse_pages(pages, entity)), entity).drop("record")
    )
    # Don't mark unusable pages as processed: the file may have been read while it was still being written.
    processed_pages = materialize(
        parsed.filter("usable")
        .groupBy(*_RESPONSE_KEY)
        .agg(count("pos").alias("records"))
    )
    release.upsert(
        processed_table, processed_pages, _RESPONSE_KEY, layout=EXPORT_LAYOUT
    )
    page_offsets = with_global_measures(
        processed_pages.drop("export_id"),
        ["response_id"],
        earlier=sum_before(col("records")),
    )
    arrival_cols = {
        "seq": col("earlier") + col("pos") + seq_offset,
        "run_id": col("export_id"),
    }
    records = parsed.filter("pos IS NOT NULL").withColumn(
        "reason", quarantine_reason(entity)
    )

    invalid_records = records.filter("reason IS NOT NULL")
    release.append(
        f"{feed_table}_quarantine",
        invalid_records.select(*_RESPONSE_KEY, "pos", "reason", "malformed"),
        EXPORT_LAYOUT,
    )
    valid_records = (
        records.filter("reason IS NULL")
        .join(page_offsets, "response_id")
        .withColumns(arrival_cols)
    )
    release.append(feed_table, valid_records.select(*StructType.fromDDL(schema).names))
    return release.appended(feed_table)


def update_from_pages(
    warehouse: Warehouse,
    ticket_pages: DataFrame,
    user_pages: DataFrame,
    reports: Callable[[Release], None] | None = None,
) -> None:
    """Update the feeds and the five tables from the landed pages in a single release.

    Pages processed by an earlier run are skipped, so a scheduler can pass all pages on every run.
    The optional ``reports`` callback runs after the merge and can add more tables to the release.
    """
    with job_run(warehouse, JOB_NAME) as release:
        tickets = append_to_feed(release, ticket_pages, "tickets")
        merge_result = merge_tickets(release, tickets, batch=release.number)
        users = append_to_feed(release, user_pages, "users")
        changes = {
            "tickets": merge_result.written,
            "users": merge_users(release, users).filter("action != 'unchanged'"),
        }
        log_run(
            release,
            JOB_NAME,
            "loaded",
            {"ticket_feed": tickets, "user_feed": users, **changes},
        )
        if reports:
            reports(release)
