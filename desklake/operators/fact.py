"""The ticket fact table: one flattened row per ticket, with the definitions shared by all reports.

* ``status``, ``priority`` and ``channel`` are lowercased because casing is inconsistent in the source.
* A ticket is resolved if it is solved or closed. Any other status, including null, is open.
* ``resolved_at`` is the solve time of a resolved ticket, falling back to its last update time.
* Deleted tickets stay in the warehouse but are excluded from the fact table.
* Durations are whole minutes as computed by the source, in both ``calendar`` and ``business`` time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, col, lit

from desklake.operators.versions import latest_version

RESOLVED_STATUSES = ("solved", "closed")
DELETED_STATUS = "deleted"
CLOCKS = ("calendar", "business")

# The widest columns, read only by the text models. Jobs that persist the fact table drop them.
FREE_TEXT_COLUMNS = ("subject", "description")

# Maps each duration name in the fact table to its source field in ``metric_set``.
DURATION_FIELDS = {
    "reply": "reply_time_in_minutes",
    "first_resolution": "first_resolution_time_in_minutes",
    "resolution": "full_resolution_time_in_minutes",
    "agent_wait": "agent_wait_time_in_minutes",
    "requester_wait": "requester_wait_time_in_minutes",
    "on_hold": "on_hold_time_in_minutes",
}


def minutes(duration: str, clock: str = "calendar") -> Column:
    """Return the fact table column for a duration in calendar or business minutes."""
    if duration not in DURATION_FIELDS or clock not in CLOCKS:
        raise ValueError(
            f"expected one of {list(DURATION_FIELDS)} on one of {CLOCKS}, got {duration!r}, {clock!r}"
        )
    return col(f"{duration}_{clock}")


def is_live() -> Column:
    """Return a null-safe predicate that matches tickets that are not deleted."""
    return ~col("status").eqNullSafe(DELETED_STATUS)


def distinct_tags() -> Column:
    """Return a row's non-null tags, deduplicated by exact match."""
    return array_except("tags", array(lit(None).cast("string")))


def ticket_states(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Project typed ticket records onto the fact table schema, passing through the columns in ``carry``."""
    # Keep this a single projection directly on the scan; otherwise Spark does not prune nested fields.
    is_resolved = f"coalesce(lower(status) IN {RESOLVED_STATUSES}, false)"
    return records.selectExpr(
        "id AS ticket_id",
        "created_at",
        "updated_at",
        "lower(status) AS status",
        "lower(priority) AS priority",
        "lower(via.channel) AS channel",
        "type",
        f"{is_resolved} AS is_resolved",
        f"IF({is_resolved}, coalesce(metric_set.solved_at, updated_at), NULL) AS resolved_at",
        "group_id",
        "requester_id",
        "submitter_id",
        "assignee_id",
        "organization_id",
        "problem_id",
        "via.source.from.ticket_id AS source_ticket_id",
        "via.source.rel AS source_rel",
        "metric_set IS NOT NULL AS has_metrics",
        *[
            f"metric_set.{key}.{clock} AS {name}_{clock}"
            for name, key in DURATION_FIELDS.items()
            for clock in CLOCKS
        ],
        "metric_set.reopens",
        "metric_set.replies",
        "metric_set.assignee_stations",
        "metric_set.group_stations",
        "tags",
        *FREE_TEXT_COLUMNS,
        *carry,
    )


def current_states(feed: DataFrame) -> DataFrame:
    """Return the latest state of each ticket in a feed, including deleted tickets."""
    return latest_version(ticket_states(feed, carry=["seq"]), key="ticket_id").drop(
        "seq"
    )


def ticket_fact(feed: DataFrame) -> DataFrame:
    """Build the fact table directly from a feed, with a single shuffle of only the columns used downstream."""
    return current_states(feed).filter(is_live())
