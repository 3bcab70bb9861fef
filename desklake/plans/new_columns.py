"""Add columns to a loaded tickets table and backfill them by replaying the staged pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.functions import inline

from desklake import schemas
from desklake.operators.pages import page_records
from desklake.operators.records import shred_entity
from desklake.plans.load import STATE_TABLE
from desklake.plans.logs import job_run, log_run
from desklake.plans.staging import read_staged_pages
from desklake.schemas import Field
from desklake.sources.inputs import ensure_parallelism
from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Warehouse

JOB_NAME = "add_columns"
REJECTS_TABLE = "added_column_rejects"


def add_columns(warehouse: Warehouse, fields: Sequence[Field]) -> None:
    """Add ``fields`` as columns to ``tickets``, backfilling each ticket from the exact record it was loaded from.

    Only pages containing a stored record are parsed. Malformed values become null and are recorded in
    ``added_column_rejects``. Tickets that bypassed staging get nulls, as do tickets written by a later
    merge until the backfill is rerun. Nothing is published if the table's row count changes.
    """
    names = [field.name for field in fields]
    if conflicting_names := {name.lower() for name in names} & {
        field.name for field in schemas.TICKET_FIELDS
    }:
        raise ValueError(f"the tickets table has its own {min(conflicting_names)}")
    with job_run(warehouse, JOB_NAME) as release:
        lineage = (
            release.read(STATE_TABLE)
            .selectExpr("ticket_id AS id", "seq AS response_id", "pos")
            .dropna()
        )
        pages = BatchKeys(lineage.select("response_id")).find_in(
            read_staged_pages(warehouse, "tickets")
        )
        records = page_records(
            ensure_parallelism(pages, "response_id"), "tickets"
        ).select("response_id", "pos", "record")
        values = materialize(
            shred_entity(records, fields).join(lineage, ["response_id", "pos"])
        )
        release.replace(REJECTS_TABLE, values.select("id", inline("malformed")))

        stored = release.read("tickets")
        backfilled = stored.drop(*names).join(
            values.drop("response_id", "pos", "malformed"), "id", "left"
        )
        release.replace("tickets", backfilled, release.layout("tickets"))
        if release.read("tickets").count() != stored.count():
            raise ValueError("the new columns would change the number of tickets")
        log_run(
            release,
            JOB_NAME,
            "loaded",
            {name: release.read(name) for name in ("tickets", REJECTS_TABLE)},
        )
