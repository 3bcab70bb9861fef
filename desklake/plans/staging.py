"""The staging table, which stores every raw response so that any load can be replayed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, lit

from desklake.operators.records import union_batches
from desklake.sources.scratch import work_scope
from desklake.sources.warehouse import Layout, Release, Warehouse, range_layout

STAGING_TABLE = "raw_pages"
PAGE_KEY = ("export_id", "entity", "response_id")

# Each folder holds about a day of exports, which keeps both folders and replays small.
EXPORTS_PER_FOLDER = 32
_STAGING_LAYOUT = Layout(range_by="export_block", partition_by=["entity"])
# Layout for tables with a few small rows per export or page.
EXPORT_LAYOUT = range_layout("export_id", 10)


def with_entity(pages_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``tickets`` and ``users`` responses, batch or streaming, adding an ``entity`` column."""
    return union_batches(
        *[
            df.withColumn("entity", lit(entity))
            for entity, df in pages_by_entity.items()
        ]
    )


def staging_keys(pages: DataFrame) -> DataFrame:
    """Return the staging table key of each response."""
    return pages.select(_export_block(), "entity", "response_id")


def _export_block() -> Column:
    return expr(f"export_id - pmod(export_id, {EXPORTS_PER_FOLDER})").alias(
        "export_block"
    )


def append_new_pages(release: Release, pages: DataFrame) -> DataFrame:
    """Append new responses to the staging table and return them. ``pages`` must have an ``entity`` column.

    Responses arrive already grouped by export, so they are written without a shuffle.
    """
    df = pages.select(
        "*",
        format_string("page-%d.json", "page_no").alias("file_name"),
        _export_block(),
    )
    release.append(
        STAGING_TABLE,
        release.missing_from(STAGING_TABLE, df, staging_keys(pages).columns),
        _STAGING_LAYOUT,
    )
    return release.appended(STAGING_TABLE)


def stage_pages(
    warehouse: Warehouse, pages_by_entity: Mapping[str, DataFrame]
) -> DataFrame:
    """Stage and publish each entity's new responses, and return the staging table."""
    with work_scope(), warehouse.release() as release:
        append_new_pages(release, with_entity(pages_by_entity))
    return release.read(STAGING_TABLE)


def read_staged_pages(
    warehouse: Warehouse, entity: str, export_id: int | None = None
) -> DataFrame:
    """Read an entity's raw staged responses. Filtering by ``export_id`` scans only that export's folder."""
    pages = warehouse.read(STAGING_TABLE).filter(col("entity") == entity)
    if export_id is not None:
        export_block = export_id - export_id % EXPORTS_PER_FOLDER
        pages = pages.filter(
            (col("export_block") == export_block) & (col("export_id") == export_id)
        )
    return pages.drop("entity", "export_block", "file_name")
