"""End-to-end pipeline: stage landed ticket pages, load the warehouse tables and publish a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from desklake.kpis.volume import channel_mix
from desklake.operators.fact import is_live, ticket_states
from desklake.operators.pages import (
    select_reachable_pages,
    summarize_pagination,
    explode_pages,
    parse_pages,
    collapse_to_responses,
)
from desklake.operators.records import quarantine_reason, type_records
from desklake.operators.tables import TICKET_KEYS, ticket_records
from desklake.operators.versions import latest_version
from desklake.plans.load import replace_tickets
from desklake.plans.logs import job_run, log_run
from desklake.plans.staging import stage_pages, read_staged_pages
from desklake.sources.inputs import ensure_parallelism
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Release, Warehouse

JOB_NAME = "pages_to_dashboard"
DASHBOARD_TABLE = "channel_dashboard"


def _load_staged(release: Release, staged_pages: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the ticket tables from all complete staged exports, and return the tables written.

    Incomplete exports go to ``skipped_exports`` and invalid records to ``quarantine``. Both keep references
    to their source in staging, as does every ticket's state.
    """
    parsed_pages = parse_pages(
        ensure_parallelism(staged_pages, "response_id"), "tickets"
    )
    typed_rows = materialize(
        type_records(explode_pages(parsed_pages), "tickets").drop("record")
    )
    responses = collapse_to_responses(typed_rows)
    export_summaries = materialize(summarize_pagination(responses))
    release.replace("skipped_exports", export_summaries.filter("NOT complete"))

    reachable_pages = select_reachable_pages(
        responses, export_summaries.filter("complete")
    )
    records = typed_rows.filter("pos IS NOT NULL").join(
        reachable_pages, "response_id", "left_semi"
    )
    reason = quarantine_reason("tickets")
    validation_results = records.select(
        "response_id",
        "export_id",
        "page_no",
        "pos",
        reason.alias("reason"),
        "malformed",
    )
    release.replace("quarantine", validation_results.filter("reason IS NOT NULL"))

    valid_records = records.filter(reason.isNull()).withColumnRenamed(
        "response_id", "seq"
    )
    replace_tickets(release, latest_version(valid_records, arrival=["seq", "pos"]))
    return {
        name: release.read(name)
        for name in (*TICKET_KEYS, "skipped_exports", "quarantine")
    }


def load_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Stage ticket pages, and rebuild the ticket tables from all complete exports in staging."""
    stage_pages(warehouse, {"tickets": pages})
    with job_run(warehouse, "load_pages") as release:
        log_run(
            release,
            "load_pages",
            "loaded",
            _load_staged(release, read_staged_pages(warehouse, "tickets")),
        )


def pages_to_dashboard(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Load pages as :func:`load_pages` does, then publish and return the channel dashboard.

    Staging is committed first and all other tables together, so an interrupted run is safe to retry.
    """
    stage_pages(warehouse, {"tickets": pages})
    with job_run(warehouse, JOB_NAME) as release:
        tables = _load_staged(release, read_staged_pages(warehouse, "tickets"))
        log_run(release, JOB_NAME, "loaded", tables)
        fact = ticket_states(ticket_records(tables)).filter(is_live())
        release.replace(DASHBOARD_TABLE, channel_mix(fact).drop("share"))
    return release.read(DASHBOARD_TABLE)
