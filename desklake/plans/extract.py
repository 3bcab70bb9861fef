"""Extract the landed pages of each export into a JSON snapshot.

Maintains three tables each for ``tickets`` and ``users``, all upserted by export:

* ``<entity>_snapshot``: JSON array files of full records, partitioned by export;
* ``<entity>_exports``: each export's pagination completeness, record count and output folder;
* ``<entity>_columns``: each snapshot's flattened column names, column count and record count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from desklake.defaults import EXPORT_START
from desklake.functions.casts import cast_scalar
from desklake.functions.json import canonical_json, json_path_value, parse_structure
from desklake.operators.pages import (
    select_reachable_pages,
    summarize_pagination,
    explode_pages,
    parse_pages,
    collapse_to_responses,
)
from desklake.operators.profile import schema_profile
from desklake.operators.records import union_batches
from desklake.operators.sequences import with_global_measures, max_before
from desklake.operators.versions import dedup_versions, first_seen
from desklake.plans.logs import CURSOR_TABLE, read_cursor
from desklake.plans.staging import EXPORT_LAYOUT
from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.snapshots import to_json_arrays, json_array_layout
from desklake.sources.warehouse import Release, Warehouse

# Large exports are split into multiple files, each built by one task from at most this many pages.
PAGES_PER_FILE = 8
_EXPORT_KEY = ["export_id"]
_EXPORT_VERSION_KEY = ["export_id", "id", "updated_at"]


class ExtractResult(NamedTuple):
    """The result of an extract: a per-export report and a listing of the records written."""

    exports: DataFrame
    records: DataFrame


def _part() -> Column:
    """Return the index of a page's output file within its export."""
    return floor(col("page_no") / PAGES_PER_FILE)


def _rebalance_pages(pages: DataFrame) -> DataFrame:
    """Repartition pages to a multiple of the core count, since JSON volume is heavily skewed across input splits."""
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / cores
    )
    return pages.repartition(partitions_per_core * cores, *_EXPORT_KEY, _part())


def _parse_export_pages(
    pages: DataFrame, entity: str, field_names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse each page once and return the record rows and a pagination summary per export."""
    columns = {name: json_path_value("record", f"$.{name}") for name in field_names}
    columns |= {"json": canonical_json("record")}
    rows = materialize(
        explode_pages(parse_pages(_rebalance_pages(pages), entity))
        .withColumns(columns)
        .drop("record")
    )
    return rows, materialize(summarize_pagination(collapse_to_responses(rows)))


def _write_snapshots(
    release: Release, name: str, records: DataFrame, exports: DataFrame
) -> None:
    """Overwrite the given exports' snapshots. The first file of each is always written, even as an empty array."""
    parts = union_batches(
        records.select(*_EXPORT_KEY, "page_no", "pos", "json"),
        exports.withColumn("page_no", lit(0)),
    )
    parts = parts.withColumn("part", _part())
    files = to_json_arrays(
        parts, [*_EXPORT_KEY, "part"], order=["page_no", "pos"]
    ).drop("part")
    release.upsert(
        name,
        files,
        _EXPORT_KEY,
        BatchKeys(exports, distinct=True),
        json_array_layout("export_id"),
    )


def _write(
    release: Release,
    entity: str,
    records: DataFrame,
    listing: DataFrame,
    pagination: DataFrame,
    saved: str,
) -> DataFrame:
    """Write snapshots for the exports matching the ``saved`` predicate and return a report on all exports."""
    exports = pagination.filter(saved).select(*_EXPORT_KEY)
    _write_snapshots(release, f"{entity}_snapshot", records, exports)
    profile = schema_profile(
        records.withColumn("record", parse_structure("json")), by=_EXPORT_KEY
    )
    release.upsert(
        f"{entity}_columns",
        profile,
        _EXPORT_KEY,
        BatchKeys(exports, distinct=True),
        EXPORT_LAYOUT,
    )

    folder = concat(
        lit(f"{release.new_folder(f'{entity}_snapshot')}/export_id="), "export_id"
    )
    output_columns = {
        "records": when(expr(saved), zeroifnull("count")),
        "folder": when(expr(saved), folder),
    }
    report = (
        pagination.join(listing.groupBy(*_EXPORT_KEY).count(), _EXPORT_KEY, "left")
        .withColumns(output_columns)
        .drop("count")
    )
    release.upsert(
        f"{entity}_exports",
        report,
        _EXPORT_KEY,
        BatchKeys(pagination.select(*_EXPORT_KEY), distinct=True),
        EXPORT_LAYOUT,
    )
    return report


def extract_tickets(release: Release, pages: DataFrame) -> ExtractResult:
    """Write a snapshot of each complete ticket export, keeping the first occurrence of each version.

    Versions are deduplicated on the raw source text of ``id`` and ``updated_at``.
    """
    field_names = ["id", "updated_at", "status"]
    rows, pagination = _parse_export_pages(pages, "tickets", field_names)
    reachable_pages = select_reachable_pages(
        collapse_to_responses(rows), pagination.filter("complete")
    )
    # Deduplicate on a narrow projection, then join back to get the JSON payloads.
    reachable_records = rows.filter("pos IS NOT NULL").join(
        reachable_pages, "response_id", "left_semi"
    )
    deduplicated = materialize(
        dedup_versions(
            reachable_records.select(
                "response_id", "export_id", "page_no", "pos", *field_names
            ),
            keys=_EXPORT_VERSION_KEY,
            arrival=["page_no", "pos"],
        )
    )
    records = rows.join(deduplicated, ["response_id", "pos"], "left_semi")
    report = _write(
        release, "tickets", records, deduplicated, pagination, saved="complete"
    )
    return ExtractResult(
        report,
        deduplicated.select("export_id", "page_no", "pos", *field_names, "copies"),
    )


def extract_users(release: Release, pages: DataFrame) -> ExtractResult:
    """Write a snapshot of each user export that has a first page, including all users read before any failure."""
    field_names = ["id", "name", "email", "role"]
    rows, pagination = _parse_export_pages(pages, "users", field_names)
    reachable_pages = materialize(
        select_reachable_pages(collapse_to_responses(rows), pagination).select(
            "response_id", "complete"
        )
    )
    records = rows.filter("pos IS NOT NULL").join(reachable_pages, "response_id")
    report = _write(
        release, "users", records, records, pagination, saved="first_absent_page > 0"
    )
    return ExtractResult(
        report, records.select("export_id", "page_no", "pos", *field_names, "complete")
    )


def run_extract(
    warehouse: Warehouse, ticket_pages: DataFrame, user_pages: DataFrame
) -> DataFrame:
    """Extract each export's tickets and, if that succeeds, its users.

    Stores and returns each export's ``outcome`` and record counts. If a snapshot is not written,
    any snapshot stored for that export by an earlier run is preserved.
    """
    with work_scope() as retain, warehouse.release() as release:
        tickets = extract_tickets(release, ticket_pages).exports
        eligible_user_pages = user_pages.join(
            tickets.filter("complete"), "export_id", "left_semi"
        )
        users = extract_users(release, eligible_user_pages).exports
        runs = (
            tickets.selectExpr("export_id", "records AS ticket_records")
            .join(user_pages.select("export_id").distinct(), "export_id", "full")
            .join(
                users.selectExpr("export_id", "complete", "records AS user_records"),
                "export_id",
                "left",
            )
        )
        outcome = (
            when(col("ticket_records").isNull(), "tickets_failed")
            .when(col("user_records").isNull(), "users_failed")
            .when(~col("complete"), "users_partial")
            .otherwise("complete")
        )
        report = retain(
            runs.select(
                "export_id", outcome.alias("outcome"), "ticket_records", "user_records"
            )
        )
        release.upsert("extract_runs", report, _EXPORT_KEY, layout=EXPORT_LAYOUT)
    return report


def _with_cursors(pagination: DataFrame, records: DataFrame, cursor: int) -> DataFrame:
    """Add each export's start and end cursors. The cursor never decreases, so it is a running maximum timestamp."""
    max_timestamps = records.groupBy(*_EXPORT_KEY).agg(F.max("stamp").alias("newest"))
    with_running_max = with_global_measures(
        materialize(pagination.join(max_timestamps, _EXPORT_KEY, "left")),
        _EXPORT_KEY,
        reached=max_before(col("newest")),
    )
    with_start_cursor = with_running_max.withColumn(
        "start_cursor", greatest("reached", lit(cursor))
    )
    return with_start_cursor.withColumn(
        "end_cursor", greatest("start_cursor", "newest")
    ).drop("newest", "reached")


def extract_changes(
    warehouse: Warehouse, pages: DataFrame, start: int = EXPORT_START
) -> DataFrame:
    """Extract changes since the cursor from each new, complete ticket export and advance the cursor.

    The cursor is in epoch seconds and defaults to ``start`` if none is stored. It is published atomically with the
    records, so it never gets ahead of them. Records are written to ``changes_snapshot`` as JSON and listed in
    ``changes``, which is returned in full. ``changes_set_aside`` quarantines records flagged ``late``,
    ``no_timestamp`` or ``malformed_timestamp``. ``changes_exports`` holds each export's outcome, cursors and counts.
    """
    last_export, cursor = read_cursor(warehouse, start)
    new_pages = (
        pages if last_export is None else pages.filter(col("export_id") > last_export)
    )
    with work_scope(), warehouse.release() as release:
        rows, pagination = _parse_export_pages(
            new_pages, "tickets", ["id", "updated_at", "generated_timestamp"]
        )
        reachable_pages = materialize(
            select_reachable_pages(
                collapse_to_responses(rows), pagination.filter("complete")
            ).select("response_id")
        )
        records = rows.filter("pos IS NOT NULL").join(
            reachable_pages, "response_id", "left_semi"
        )
        records = records.withColumn(
            "stamp", cast_scalar("generated_timestamp", "bigint")
        )
        exports = materialize(_with_cursors(pagination, records, cursor))
        reason = (
            when(col("generated_timestamp").isNull(), "no_timestamp")
            .when(col("stamp").isNull(), "malformed_timestamp")
            .when(col("stamp") < col("start_cursor"), "late")
        )
        classified = records.join(exports, _EXPORT_KEY).withColumn("reason", reason)
        quarantined = classified.filter("reason IS NOT NULL").select(
            *_EXPORT_KEY, "page_no", "pos", "reason", "json"
        )
        release.append("changes_set_aside", quarantined)

        position_key = [*_EXPORT_KEY, "page_no", "pos"]
        output_columns = [
            *position_key,
            "id",
            "updated_at",
            "stamp AS generated_timestamp",
            "start_cursor",
            "end_cursor",
        ]
        release.append(
            "changes",
            first_seen(
                classified.filter("reason IS NULL").selectExpr(*output_columns),
                _EXPORT_VERSION_KEY,
                position_key,
            ),
        )
        new_changes = release.appended("changes")
        complete_exports = exports.filter("complete")
        _write_snapshots(
            release,
            "changes_snapshot",
            records.join(new_changes, position_key, "left_semi"),
            complete_exports.select(*_EXPORT_KEY),
        )

        report = exports
        for name, df in (
            ("records", new_changes),
            ("set_aside", release.appended("changes_set_aside")),
        ):
            counts = df.groupBy(*_EXPORT_KEY).agg(count("*").alias(name))
            report = report.join(counts, _EXPORT_KEY, "left").fillna({name: 0})
        release.upsert(
            "changes_exports",
            report,
            _EXPORT_KEY,
            BatchKeys(exports.select(*_EXPORT_KEY), distinct=True),
            EXPORT_LAYOUT,
        )
        if not complete_exports.isEmpty():
            release.replace(
                CURSOR_TABLE,
                complete_exports.selectExpr(
                    "max(export_id) AS run_id", "max(end_cursor) AS end_cursor"
                ),
            )
    return release.read("changes")
