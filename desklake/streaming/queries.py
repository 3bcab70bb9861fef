"""Run the streaming jobs as backfills over the archive in a data directory.

Archived rows are written unchanged to an inbox directory, one delivery at a time in arrival order. After each
delivery, the job resumes from its checkpoint, processes the available data and stops. Tables are written to the
warehouse directory ``output`` (by default a new one on the cluster's shared storage), where the live job can take over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from desklake.defaults import HISTORY_END, REPORT_TIME
from desklake.plans.load import split_by_arrival
from desklake.plans.reporting import read_dashboard_metrics
from desklake.plans.staging import with_entity
from desklake.schemas import PAGE_SCHEMA, TICKET_FEED_SCHEMA
from desklake.sources import inputs
from desklake.sources.folders import Location
from desklake.sources.scratch import new_output_folder
from desklake.sources.warehouse import Warehouse
from desklake.streaming import ingest, monitors, pages, refresh
from desklake.streaming.cycles import read_file_stream
from desklake.streaming.sizing import limit_task_size

DELIVERY_CUTOFFS = (HISTORY_END, datetime(2020, 3, 1))


def backfill(
    archive: DataFrame,
    schema: StructType | str,
    output: str,
    start_query: partial[StreamingQuery],
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> None:
    """Replay an archive through ``start_query(stream, checkpoint=..., cycle=None)``, restarting at each cutoff.

    The stream uses the given schema, but the archive only needs the columns that the job reads. Each
    delivery is written only once, so an interrupted backfill is safe to rerun.
    """
    _process_deliveries(split_by_arrival(archive, cutoffs), schema, output, start_query)


def _process_deliveries(
    deliveries: list[DataFrame],
    schema: StructType | str,
    output: str,
    start_query: partial[StreamingQuery],
) -> None:
    spark = deliveries[0].sparkSession
    backfill_dir = f"{output}/backfills/{start_query.func.__name__}"
    with limit_task_size(spark):
        for index, delivery in enumerate(deliveries):
            landing_dir = f"{backfill_dir}/inbox/delivery-{index}"
            if not Location(spark, f"{landing_dir}/_SUCCESS").exists():
                delivery.write.mode("append").parquet(landing_dir)
            stream = read_file_stream(spark, f"{backfill_dir}/inbox", schema)
            start_query(
                stream, checkpoint=f"{backfill_dir}/checkpoint", cycle=None
            ).awaitTermination()


def _read_ticket_feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.ticket_feed(spark, data_dir).select("fetched_at", "id", *columns)


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ticket pages in arrival order and return the stored records."""
    output_dir = output or new_output_folder(spark)
    table_path = f"{output_dir}/ingested_records"
    backfill(
        inputs.pages(spark, data_dir, "tickets"),
        PAGE_SCHEMA,
        output_dir,
        partial(ingest.start_ingest, table=table_path),
    )
    return ingest.ingested_records(spark, table_path).selectExpr(
        "response_id",
        "pos",
        "export_id",
        "page_no",
        "id",
        "updated_at",
        "status",
        "metric_set IS NOT NULL AS has_metrics",
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the ticket feed into one row per ticket version, with its status and priority."""
    warehouse = Warehouse(spark, output)
    feed = _read_ticket_feed(spark, data_dir, "updated_at", "seq", "status", "priority")
    backfill(
        feed,
        feed.schema,
        warehouse.root,
        partial(ingest.start_dedup, warehouse=warehouse),
    )
    return warehouse.read(ingest.VERSIONS_TABLE).drop("fetched_at")


def stream_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming refresh over the ticket feed and return the resulting dashboard."""
    warehouse = Warehouse(spark, output)
    feed = inputs.ticket_feed(spark, data_dir)
    backfill(
        feed,
        TICKET_FEED_SCHEMA,
        warehouse.root,
        partial(refresh.start_refresh, warehouse=warehouse),
    )
    return warehouse.read(refresh.DASHBOARD_TABLE).select(
        "group_id",
        "channel",
        "tickets",
        "open_tickets",
        "resolved",
        "reopened",
        "mean_reply",
        "mean_resolution",
    )


def stream_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
    cut: datetime = HISTORY_END,
) -> DataFrame:
    """Stream the ticket and user pages into the tables and star schema, and return the dashboard metrics."""
    earlier_pages, later_pages = {}, {}
    for entity in inputs.PAGE_TABLES:
        landed_pages = inputs.read_landed_pages(spark, data_dir, entity)
        (cutoff_response_id,) = (
            split_by_arrival(landed_pages, [cut])[1].agg(F.min("response_id")).first()
        )
        is_later = coalesce(col("response_id") >= lit(cutoff_response_id), lit(False))
        earlier_pages[entity], later_pages[entity] = landed_pages.filter(
            ~is_later
        ), landed_pages.filter(is_later)
    # Write all responses for a page to one file to preserve their order when a delivery is split into micro-batches.
    deliveries = [
        with_entity(pages_by_entity).repartitionByRange("export_id", "page_no")
        for pages_by_entity in (earlier_pages, later_pages)
    ]

    warehouse = Warehouse(spark, output)
    lookup_tables = {
        "groups": inputs.support_groups(spark, data_dir),
        "policy": inputs.sla_targets(spark, data_dir),
    }
    start_query = partial(
        pages.start_page_refresh,
        **lookup_tables,
        clock=lambda: as_of,
        warehouse=warehouse,
    )
    _process_deliveries(deliveries, deliveries[0].schema, warehouse.root, start_query)
    return read_dashboard_metrics(warehouse.current())


def stream_cycle_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the ticket feed into activity counts per 45-minute window and channel."""
    warehouse = Warehouse(spark, output)
    feed = _read_ticket_feed(spark, data_dir, "updated_at", "via")
    backfill(
        feed,
        TICKET_FEED_SCHEMA,
        warehouse.root,
        partial(monitors.start_window_volume, warehouse=warehouse),
    )
    return warehouse.read(monitors.VOLUME_TABLE)


def stream_sla_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the ticket feed against the SLA policy and return the resulting alerts."""
    warehouse = Warehouse(spark, output)
    feed = _read_ticket_feed(
        spark,
        data_dir,
        "seq",
        "created_at",
        "updated_at",
        "status",
        "priority",
        "metric_set",
    )
    start_query = partial(
        monitors.start_sla_alerts,
        policy=inputs.sla_targets(spark, data_dir),
        warehouse=warehouse,
    )
    backfill(feed, TICKET_FEED_SCHEMA, warehouse.root, start_query)
    return warehouse.read(monitors.ALERTS_TABLE).drop("seq")


def stream_requester_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the ticket feed and return the bursts of tickets opened by a single requester."""
    warehouse = Warehouse(spark, output)
    feed = _read_ticket_feed(spark, data_dir, "requester_id", "created_at")
    backfill(
        feed,
        TICKET_FEED_SCHEMA,
        warehouse.root,
        partial(monitors.start_requester_bursts, warehouse=warehouse),
    )
    return warehouse.read(monitors.BURSTS_TABLE)
