"""Streaming ingestion: parse landed ticket pages into typed records, and deduplicate a change feed into versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, when
from pyspark.sql.streaming import StreamingQuery

from desklake.operators.pages import explode_pages, parse_pages
from desklake.operators.records import type_records
from desklake.operators.versions import VERSION_KEY, first_seen
from desklake.schemas import PAGE_SCHEMA
from desklake.sources.warehouse import Release, Warehouse
from desklake.streaming.cycles import (
    DEFAULT_TRIGGER_INTERVAL,
    StateTable,
    scheduled,
    start_micro_batch_query,
)

VERSIONS_TABLE = "ticket_versions"


def _to_ingest_rows(pages: DataFrame) -> DataFrame:
    """Return one typed row per record in the usable pages, and one row with the raw body per unusable page."""
    parsed_df = parse_pages(pages.withColumn("unusable_body", col("body")), "tickets")
    parsed_df = parsed_df.withColumn(
        "unusable_body", when(~col("usable"), col("unusable_body"))
    )
    typed_df = type_records(
        explode_pages(parsed_df).filter("pos IS NOT NULL OR NOT usable"), "tickets"
    )
    return typed_df.withColumn("kind", expr("IF(usable, 'record', 'unusable')")).drop(
        "record", "usable", "is_last"
    )


def start_ingest(
    pages: DataFrame,
    table: str,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the records from a stream of ticket pages to a Parquet table with exactly-once semantics."""
    return (
        scheduled(_to_ingest_rows(pages), checkpoint, cycle)
        .partitionBy("kind")
        .format("parquet")
        .start(str(table))
    )


def _read_by_kind(spark: SparkSession, table: str, kind: str) -> DataFrame:
    schema = _to_ingest_rows(spark.createDataFrame([], PAGE_SCHEMA)).schema
    return (
        spark.read.schema(schema)
        .parquet(str(table))
        .filter(col("kind") == kind)
        .drop("kind")
    )


def ingested_records(spark: SparkSession, table: str) -> DataFrame:
    """Read the typed records written by :func:`start_ingest`, with their page and position."""
    return _read_by_kind(spark, table, "record").drop("unusable_body")


def read_unusable_responses(spark: SparkSession, table: str) -> DataFrame:
    """Read the raw responses quarantined by :func:`start_ingest`."""
    return _read_by_kind(spark, table, "unusable").selectExpr(
        "response_id",
        "export_id",
        "page_no",
        "fetched_at",
        "http_status",
        "unusable_body AS body",
    )


def start_dedup(
    changes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the first occurrence of each ticket version to ``ticket_versions``, no matter how late it arrives."""
    versions = StateTable(VERSIONS_TABLE, VERSION_KEY, time="updated_at")

    def append_new_versions(
        release: Release, batch_df: DataFrame, _batch_id: int
    ) -> None:
        versions.add(release, first_seen(batch_df), versions.lookup(release, batch_df))

    return start_micro_batch_query(
        changes, warehouse, checkpoint, append_new_versions, cycle
    )


def drop_recent_duplicates(changes: DataFrame, watermark_delay: str) -> DataFrame:
    """Drop duplicates that arrive within ``watermark_delay`` of the first occurrence, using bounded state.

    Intended for sinks that tolerate occasional late duplicates. The watermark uses processing time, so an
    old version arriving for the first time is never dropped.
    """
    timestamped_df = changes.withColumn("_seen_at", current_timestamp()).withWatermark(
        "_seen_at", watermark_delay
    )
    return timestamped_df.dropDuplicatesWithinWatermark(list(VERSION_KEY)).drop(
        "_seen_at"
    )
