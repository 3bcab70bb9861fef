"""Load typed records into the warehouse tables by full overwrite or incremental merge.

``ticket_state`` is maintained alongside ``tickets``, ``ticket_metrics``, ``via`` and ``tags``. It holds each
ticket's fact columns, source batch and arrival position: either a feed's ``seq``, or a staged response and a
``pos`` within it. Merges compare against this table, and reports can read it without a join. All five tables
are partitioned by the same ticket id ranges.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from desklake import schemas
from desklake.functions.time import timestamp_literal
from desklake.operators.fact import FREE_TEXT_COLUMNS, is_live, ticket_states
from desklake.operators.tables import (
    TICKET_KEYS,
    project_fields,
    build_ticket_tables,
    user_table,
)
from desklake.operators.versions import latest_users, latest_version
from desklake.plans.logs import job_run, log_run
from desklake.quality.loads import row_count_reconcile
from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Release, Tables, Warehouse, range_layout

STATE_TABLE = "ticket_state"
GROUPS_TABLE = "groups"
WAREHOUSE_TABLES = (*TICKET_KEYS, "users")
_TABLE_KEYS = TICKET_KEYS | {STATE_TABLE: "ticket_id"}
_ARRIVAL_COLUMN_TYPES = {"seq": "bigint", "pos": "int"}

log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The ticket states written by a merge, and the ``recall`` columns of the states they replaced."""

    written: DataFrame
    replaced: DataFrame


def read_ticket_fact(tables: Tables) -> DataFrame:
    """Read the ticket fact table from a loaded warehouse, without the free-text columns."""
    return tables.read(STATE_TABLE).filter(is_live())


def split_by_arrival(feed: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split the feed into consecutive batches: before the first cutoff, between cutoffs, and from the last onward."""
    arrival = col("fetched_at")
    lower_bounds = [
        lit(True),
        *[arrival >= timestamp_literal(cutoff) for cutoff in cutoffs],
    ]
    upper_bounds = [
        *[arrival < timestamp_literal(cutoff) for cutoff in cutoffs],
        lit(True),
    ]
    return [feed.filter(start & end) for start, end in zip(lower_bounds, upper_bounds)]


def _with_arrival_columns(records: DataFrame) -> DataFrame:
    missing = {
        name: lit(None).cast(data_type)
        for name, data_type in _ARRIVAL_COLUMN_TYPES.items()
        if name not in records.columns
    }
    return records.withColumns(missing)


def _build_ticket_states(records: DataFrame, batch: int | None) -> DataFrame:
    states = ticket_states(
        _with_arrival_columns(records), carry=list(_ARRIVAL_COLUMN_TYPES)
    ).drop(*FREE_TEXT_COLUMNS)
    return states.withColumn("last_batch", lit(batch).cast("int"))


def replace_tickets(
    release: Release, records: DataFrame, truncate: bool = True
) -> DataFrame:
    """Overwrite the ticket tables with typed records, one per ticket, and return the materialized records."""
    records = materialize(records)
    range_bits = BatchKeys(records.select("id"), distinct=True).fitting_bits()
    for name, rows in (
        build_ticket_tables(records, truncate)
        | {STATE_TABLE: _build_ticket_states(records, batch=None)}
    ).items():
        release.replace(name, rows, range_layout(_TABLE_KEYS[name], range_bits))
    return records


def replace_users(release: Release, records: DataFrame, truncate: bool = True) -> None:
    """Overwrite the ``users`` table with typed records, one per user."""
    range_bits = BatchKeys(records.select("id"), distinct=True).fitting_bits()
    release.replace(
        "users", user_table(records, truncate), range_layout("id", range_bits)
    )


def replace_groups(release: Release, groups: DataFrame, truncate: bool = True) -> None:
    """Overwrite the ``groups`` table with the given support groups."""
    release.replace(
        GROUPS_TABLE, project_fields(groups, schemas.GROUP_FIELDS, truncate)
    )


def merge_tickets(
    release: Release,
    changes: DataFrame,
    batch: int,
    earliest_copy_wins: bool = False,
    recall: Sequence[str] = (),
) -> MergeResult:
    """Insert new tickets and replace stored ones with newer versions, including all their metrics and tags.

    A duplicate of the stored version is ignored. With ``earliest_copy_wins`` it replaces the stored row if it arrived
    earlier, making the result independent of batch order. Reads only the id ranges in ``changes``, projecting the
    comparison columns and those in ``recall``, and rewrites only the ranges containing upserted tickets.
    """
    if STATE_TABLE in release:
        stored = release.read(
            STATE_TABLE, BatchKeys(changes.selectExpr("id AS ticket_id"))
        )
    else:
        stored = _build_ticket_states(changes, batch).limit(0)
    stored_versions = stored.select(
        col("ticket_id").alias("id"),
        struct("updated_at", *_ARRIVAL_COLUMN_TYPES, *recall).alias("held"),
    )
    should_upsert = expr("held.updated_at IS NULL OR updated_at > held.updated_at")
    if earliest_copy_wins:
        should_upsert |= expr(
            "updated_at = held.updated_at AND (seq < held.seq OR seq = held.seq AND pos < held.pos)"
        )
    incoming = latest_version(
        _with_arrival_columns(changes), arrival=list(_ARRIVAL_COLUMN_TYPES)
    )
    upserts = materialize(
        incoming.join(stored_versions, "id", "left").filter(should_upsert)
    )

    # A ticket may have had all its tags removed, so delete old rows by upserted ticket id, not by the new rows' keys.
    ids = BatchKeys(upserts.select("id"), distinct=True)
    written = _build_ticket_states(upserts, batch)
    for name, rows in (build_ticket_tables(upserts) | {STATE_TABLE: written}).items():
        release.upsert(name, rows, [_TABLE_KEYS[name]], replacing=ids)
    return MergeResult(
        written, replaced=upserts.filter("held IS NOT NULL").select("held.*")
    )


def upsert_tickets(warehouse: Warehouse, changes: DataFrame, batch: int) -> None:
    """Merge one batch of a ticket feed and publish the ticket tables atomically. The merge is idempotent."""
    with job_run(warehouse, "upsert_tickets") as release:
        result = merge_tickets(release, changes, batch)
        log_run(
            release,
            "upsert_tickets",
            "loaded",
            {"written": result.written, "replaced": result.replaced},
        )


def merge_users(release: Release, changes: DataFrame) -> DataFrame:
    """Merge rows from a user feed. Incoming records take precedence, and only new or changed rows are written.

    Returns the incoming users with their ``action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    incoming = user_table(latest_users(changes))
    stored = (
        release.read("users", BatchKeys(changes.select("id")))
        if "users" in release
        else incoming.limit(0)
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(*incoming.columns), "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(
        stored.select("id", struct("*").alias("stored")), "id", "left"
    )
    classified = materialize(joined.withColumn("action", action).drop("stored"))
    release.upsert(
        "users", classified.filter("action != 'unchanged'").drop("action"), ["id"]
    )
    return classified


def upsert_users(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Run :func:`merge_users` on one batch, publish the changes and return its result. The merge is idempotent."""
    with warehouse.release() as release:
        return merge_users(release, changes)


def load_and_reconcile(
    warehouse: Warehouse, ticket_feed: DataFrame, user_feed: DataFrame
) -> DataFrame:
    """Rebuild the five tables from the feeds and return a row count reconciliation report.

    If the counts do not reconcile, the run is logged as ``unbalanced`` and the existing tables are preserved.
    """
    with job_run(warehouse, "load_and_reconcile") as release:
        replace_users(release, latest_users(user_feed))
        replace_tickets(release, latest_version(ticket_feed))
        tables = {name: release.read(name) for name in WAREHOUSE_TABLES}
        release.replace(
            "reconciliation", row_count_reconcile(ticket_feed, user_feed, tables)
        )
        report = release.read("reconciliation")
        counts_match = report.filter("difference != 0").isEmpty()
        log_run(
            release,
            "load_and_reconcile",
            "loaded" if counts_match else "unbalanced",
            tables,
        )
        if not counts_match:
            log.error(
                "Row counts do not add up; see the reconciliation table in %s",
                warehouse.root,
            )
            for name in (*WAREHOUSE_TABLES, STATE_TABLE):
                release.withdraw(name)
    return report
