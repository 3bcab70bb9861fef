"""Streaming refresh: merge each micro-batch of ticket changes and update the dashboard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery

from desklake.operators.fact import is_live
from desklake.plans.load import (
    STATE_TABLE,
    MergeResult,
    merge_tickets,
    read_ticket_fact,
)
from desklake.plans.logs import log_run
from desklake.sources.warehouse import Release, Warehouse
from desklake.streaming.cycles import DEFAULT_TRIGGER_INTERVAL, start_micro_batch_query

DASHBOARD_TABLE = "group_channel_dashboard"
_DASHBOARD_INPUT_COLUMNS = (
    "group_id",
    "channel",
    "status",
    "is_resolved",
    "reopens",
    "reply_calendar",
    "resolution_calendar",
)


def _compute_dashboard_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Return each ticket state's contribution to its dashboard row, negated when ``sign`` is -1."""
    metric_exprs = {
        "tickets": "1",
        "open_tickets": "NOT is_resolved",
        "resolved": "is_resolved",
        "reopened": "reopens > 0",
        "reply_sum": "reply_calendar",
        "reply_count": "reply_calendar IS NOT NULL",
        "resolution_sum": "resolution_calendar",
        "resolution_count": "resolution_calendar IS NOT NULL",
    }
    delta_exprs = [
        f"{sign} * zeroifnull(bigint({expr})) AS {name}"
        for name, expr in metric_exprs.items()
    ]
    return states.filter(is_live()).selectExpr("group_id", "channel", *delta_exprs)


def _compute_dashboard(
    release: Release, merge_result: MergeResult, is_in_sync: bool
) -> DataFrame:
    """Compute the dashboard after a merge by adding new states to the stored sums and subtracting replaced ones.

    Fall back to a full recompute if the stored dashboard is out of sync with the pre-merge ticket states.
    """
    if is_in_sync:
        partial_sums = _compute_dashboard_deltas(merge_result.written, 1).unionByName(
            _compute_dashboard_deltas(merge_result.replaced, -1)
        )
        partial_sums = partial_sums.unionByName(
            release.read(DASHBOARD_TABLE).select(*partial_sums.columns)
        )
    else:
        partial_sums = _compute_dashboard_deltas(read_ticket_fact(release), 1)
    sums = partial_sums.groupBy("group_id", "channel").agg(
        *[F.sum(name).alias(name) for name in partial_sums.columns[2:]]
    )
    means = {
        f"mean_{name}": try_divide(f"{name}_sum", f"{name}_count")
        for name in ("reply", "resolution")
    }
    return sums.filter("tickets > 0").withColumns(means)


def start_refresh(
    changes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
    reports: Callable[[Release], None] | None = None,
) -> StreamingQuery:
    """Maintain the ticket tables and ``group_channel_dashboard`` from a stream of ticket changes.

    The optional ``reports`` callback runs after each merge and can add more tables to the release, such as the star
    schema and the five dashboards. Row counts for each micro-batch are written to ``run_log``.
    """

    def process_batch(release: Release, batch_df: DataFrame, batch_id: int) -> None:
        is_in_sync = release.written_together(DASHBOARD_TABLE, STATE_TABLE)
        merge_result = merge_tickets(
            release,
            batch_df,
            batch_id,
            earliest_copy_wins=True,
            recall=_DASHBOARD_INPUT_COLUMNS,
        )
        dfs_to_count = {
            "arrived": batch_df,
            "written": merge_result.written,
            "replaced": merge_result.replaced,
        }
        log_run(release, "refresh", "loaded", dfs_to_count)
        release.replace(
            DASHBOARD_TABLE, _compute_dashboard(release, merge_result, is_in_sync)
        )
        if reports:
            reports(release)

    return start_micro_batch_query(changes, warehouse, checkpoint, process_batch, cycle)
