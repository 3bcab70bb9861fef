"""End-to-end streaming refresh from newly landed ticket and user pages to the tables, star schema and dashboards.

An export stays in staging until its ticket pages are complete. ``page_states`` stores the parse result of each
response, so a page is parsed only on arrival and on load, regardless of how long it stays in staging.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.streaming import StreamingQuery

from desklake.operators.pages import (
    select_reachable_pages,
    summarize_pagination,
    page_records,
    parse_pages,
)
from desklake.operators.records import quarantine_reason, type_records, union_batches
from desklake.operators.versions import first_per_key
from desklake.plans.load import merge_tickets, merge_users, replace_groups
from desklake.plans.logs import log_run
from desklake.plans.reporting import write_reports
from desklake.plans.staging import (
    EXPORT_LAYOUT,
    PAGE_KEY,
    STAGING_TABLE,
    append_new_pages,
    staging_keys,
)
from desklake.sources.inputs import ensure_parallelism
from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Release, Warehouse
from desklake.streaming.cycles import DEFAULT_TRIGGER_INTERVAL, start_micro_batch_query

JOB_NAME = "page_refresh"
INCOMPLETE_EXPORTS_TABLE = "incomplete_exports"
QUARANTINE_TABLE = "page_quarantine"
_PAGE_STATES_TABLE = "page_states"
_USER_ORIGINS_TABLE = "user_origins"
_ENTITIES = ("tickets", "users")


def _filter_by_entity(df: DataFrame, entity: str) -> DataFrame:
    return df.filter(col("entity") == entity)


def _resolve_loadable_pages(release: Release, staged_pages: DataFrame) -> DataFrame:
    """Update the state of exports with newly staged pages and return the keys of pages that are ready to load."""
    parsed_pages = union_batches(
        *[
            parse_pages(
                ensure_parallelism(
                    _filter_by_entity(staged_pages, entity), "response_id"
                ),
                entity,
            )
            for entity in _ENTITIES
        ]
    )
    states = parsed_pages.selectExpr(
        *PAGE_KEY, "page_no", "http_status", "usable", "is_last", "false AS loaded"
    )
    export_keys = BatchKeys(staged_pages.select("export_id"))
    states = materialize(
        states.unionByName(release.read(_PAGE_STATES_TABLE, export_keys))
        if _PAGE_STATES_TABLE in release
        else states
    )

    ticket_pagination = materialize(
        summarize_pagination(_filter_by_entity(states, "tickets"))
    )
    complete_exports = ticket_pagination.filter("complete")
    user_pagination = summarize_pagination(_filter_by_entity(states, "users")).join(
        complete_exports, "export_id", "left_semi"
    )
    reachable_pages = [
        select_reachable_pages(
            _filter_by_entity(states, entity), pagination
        ).selectExpr(f"'{entity}' AS entity", "response_id", "true AS due")
        for entity, pagination in zip(_ENTITIES, (complete_exports, user_pagination))
    ]
    flagged_states = materialize(
        states.join(union_batches(*reachable_pages), ["entity", "response_id"], "left")
    )

    updated_states = flagged_states.withColumn(
        "loaded", expr("loaded OR due IS NOT NULL")
    ).drop("due")
    release.upsert(
        _PAGE_STATES_TABLE, updated_states, ["export_id"], export_keys, EXPORT_LAYOUT
    )
    affected_exports = (
        states.select("export_id")
        .distinct()
        .join(ticket_pagination, "export_id", "left")
    )
    incomplete_exports = (
        affected_exports.filter("complete IS NOT TRUE")
        .select("export_id", "first_absent_page")
        .fillna(0)
    )
    release.upsert(
        INCOMPLETE_EXPORTS_TABLE,
        incomplete_exports,
        ["export_id"],
        export_keys,
        EXPORT_LAYOUT,
    )
    return flagged_states.filter("due AND NOT loaded").select(*PAGE_KEY)


def _read_typed_records(release: Release, pages: DataFrame, entity: str) -> DataFrame:
    """Read typed records from the given staged pages, adding a quarantine ``reason`` that is null for valid records."""
    responses = _filter_by_entity(
        release.read(
            STAGING_TABLE,
            BatchKeys(staging_keys(_filter_by_entity(pages, entity)), distinct=True),
        ),
        entity,
    )
    records = type_records(
        page_records(ensure_parallelism(responses, "response_id"), entity), entity
    ).drop("record")
    return materialize(
        records.withColumns(
            {"reason": quarantine_reason(entity), "seq": col("response_id")}
        )
    )


def _filter_newer_users(release: Release, users: DataFrame) -> DataFrame:
    """Return user records that arrived after the stored ones, since a delayed export can contain stale records."""
    latest_users = first_per_key(users, ["id"], [desc("seq"), desc("pos")])
    if _USER_ORIGINS_TABLE in release:
        stored_origins = release.read(
            _USER_ORIGINS_TABLE, BatchKeys(users.select("id"))
        ).selectExpr("id", "(seq, pos) AS held")
        latest_users = latest_users.join(stored_origins, "id", "left").filter(
            "held IS NULL OR (seq, pos) > held"
        )
    latest_users = materialize(latest_users)
    release.upsert(_USER_ORIGINS_TABLE, latest_users.select("id", "seq", "pos"), ["id"])
    return latest_users


def start_page_refresh(
    pages: DataFrame,
    groups: DataFrame,
    policy: DataFrame,
    clock: Callable[[], datetime],
    warehouse: Warehouse,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain the five tables, the groups, the star schema and the dashboards from a stream of API responses.

    The ``entity`` column marks each response as ``tickets`` or ``users``, and responses for the same page
    must arrive in order. ``clock`` returns the report time for each micro-batch. Tables are merged incrementally,
    while reports are recomputed because the age of every open ticket changes. Invalid records are written to
    ``page_quarantine``, and ``incomplete_exports`` lists the exports that are still waiting for pages.
    """

    def process_batch(release: Release, batch_df: DataFrame, batch_id: int) -> None:
        replace_groups(release, groups)
        staged_pages = append_new_pages(release, batch_df)
        loadable_pages = _resolve_loadable_pages(release, staged_pages)
        tickets, users = (
            _read_typed_records(release, loadable_pages, entity) for entity in _ENTITIES
        )
        validation_results = [
            records.select(*PAGE_KEY, "pos", "reason", "malformed")
            for records in (tickets, users)
        ]
        release.append(
            QUARANTINE_TABLE,
            union_batches(*validation_results).filter("reason IS NOT NULL"),
            EXPORT_LAYOUT,
        )

        merge_result = merge_tickets(
            release, tickets.filter("reason IS NULL"), batch_id, earliest_copy_wins=True
        )
        merged_users = merge_users(
            release, _filter_newer_users(release, users.filter("reason IS NULL"))
        )
        changed_rows = {
            "tickets": merge_result.written,
            "users": merged_users.filter("action != 'unchanged'"),
        }
        excluded_rows = {
            QUARANTINE_TABLE: release.appended(QUARANTINE_TABLE),
            INCOMPLETE_EXPORTS_TABLE: release.read(INCOMPLETE_EXPORTS_TABLE),
        }
        log_run(
            release,
            JOB_NAME,
            "loaded",
            {STAGING_TABLE: staged_pages, **changed_rows, **excluded_rows},
        )
        write_reports(release, policy, clock())

    return start_micro_batch_query(pages, warehouse, checkpoint, process_batch, cycle)
