"""The star schema for BI tools: a ticket fact table, its dimensions and a ticket-tag bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    quarter,
    to_date,
    weekday,
    year,
)

from desklake import schemas
from desklake.functions.time import period_start, periods_between
from desklake.operators.fact import distinct_tags
from desklake.operators.records import union_batches
from desklake.operators.tables import build_group_table, project_fields
from desklake.quality.checks import primary_key_check
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Layout, Release, Warehouse

USER_ROLES = ("requester", "submitter", "assignee")
PRIMARY_KEYS = {
    "fact_ticket": "ticket_id",
    "dim_user": "id",
    "dim_group": "id",
    "dim_date": "date",
}
BRIDGE_TABLE = "bridge_ticket_tag"

# Maps the fact's calendar duration columns to their names in the star schema.
_DURATION_ALIASES = {
    f"{name}_calendar": f"{name}_minutes"
    for name in ("reply", "resolution", "agent_wait", "requester_wait", "on_hold")
}
_COUNTER_COLUMNS = ("replies", "assignee_stations", "group_stations")
# Fact table columns that the dashboards need in addition to the measures most reports use.
DETAIL_COLUMNS = (
    "created_at",
    "has_metrics",
    "agent_wait_minutes",
    "requester_wait_minutes",
    "on_hold_minutes",
    *_COUNTER_COLUMNS,
)


def _select_fact_columns(fact: DataFrame) -> DataFrame:
    """Select the fact columns used by the star schema and derive the creation date, week and month."""
    return fact.withColumnsRenamed(_DURATION_ALIASES).select(
        "ticket_id",
        period_start("created_at", "day").alias("created_date"),
        period_start("created_at", "week").alias("week_start"),
        period_start("created_at", "month").alias("month_start"),
        "status",
        "priority",
        "channel",
        "is_resolved",
        "resolved_at",
        "reply_minutes",
        "resolution_minutes",
        "reopens",
        *DETAIL_COLUMNS,
        *[f"{role}_id" for role in ("group", *USER_ROLES)],
        "tags",
    )


def as_fact(fact_ticket: DataFrame) -> DataFrame:
    """Rename the duration columns of ``fact_ticket`` back to the names that the KPIs expect."""
    return fact_ticket.withColumnsRenamed(
        {alias: name for name, alias in _DURATION_ALIASES.items()}
    )


def with_names(tickets: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Join the group, requester, submitter and assignee names to each ticket. Unmatched ids get a null name.

    Pass ``users`` as a stored table so that Spark can broadcast it if it is small enough, or otherwise split
    shuffle partitions skewed by a hot requester. Few users are assignees, so they use a small lookup table.
    """
    assignees = users.select("id", "name").join(
        tickets.selectExpr("assignee_id AS id").distinct(), "id", "left_semi"
    )
    dimensions = {
        "group": groups,
        **dict.fromkeys(USER_ROLES, users),
        "assignee": materialize(assignees),
    }
    dimension_cols = [
        f"{role}_{suffix}" for role in dimensions for suffix in ("id", "name")
    ]
    other_cols = [name for name in tickets.columns if name not in dimension_cols]
    for role, dimension in dimensions.items():
        tickets = tickets.join(
            dimension.selectExpr(f"id AS {role}_id", f"name AS {role}_name"),
            f"{role}_id",
            "left",
        )
    return tickets.select(*other_cols, *dimension_cols)


def _build_date_dimension(fact: DataFrame) -> DataFrame:
    """Build one row per date, from the earliest to the latest ticket creation or resolution date."""
    date_cols = ("created_date", to_date("resolved_at"))
    date_range = fact.agg(
        F.min(least(*date_cols)).alias("first"),
        F.max(greatest(*date_cols)).alias("last"),
    )
    dates = date_range.select(
        explode(periods_between(col("first"), col("last"), "day")).alias("date")
    )
    return dates.select(
        "date",
        period_start("date", "week").alias("week_start"),
        period_start("date", "month").alias("month_start"),
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        weekday("date").alias("weekday"),
        (weekday("date") >= 5).alias("is_weekend"),
    )


def write_star(
    release: Release, fact: DataFrame, users: DataFrame, groups: DataFrame
) -> None:
    """Write the star schema to a release. The fact is partitioned by creation month, which dashboards filter on.

    Raises ``ValueError`` if the fact table or a dimension has null or duplicate primary keys.
    """
    release.replace("dim_user", users)
    fact = materialize(_select_fact_columns(fact))
    release.replace("dim_group", build_group_table(groups, fact).drop("tickets"))
    release.replace("dim_date", _build_date_dimension(fact))
    release.replace(
        BRIDGE_TABLE, fact.select("ticket_id", explode(distinct_tags()).alias("tag"))
    )
    enriched_fact = with_names(
        fact.drop("tags"),
        release.read("dim_user"),
        project_fields(groups, schemas.GROUP_FIELDS),
    )
    release.replace(
        "fact_ticket",
        enriched_fact.hint("rebalance", "month_start"),
        Layout(partition_by=["month_start"]),
    )

    key_checks = [
        primary_key_check(release.read(name), key).select(
            lit(name).alias("name"), "violation"
        )
        for name, key in PRIMARY_KEYS.items()
    ]
    violations = union_batches(*key_checks).distinct().collect()
    if violations:
        raise ValueError(
            f"the star model has broken keys: {sorted(tuple(row) for row in violations)}"
        )


def build_star(
    warehouse: Warehouse, fact: DataFrame, users: DataFrame, groups: DataFrame
) -> DataFrame:
    """Publish the star schema if its keys are valid, register its tables as views, and return ``fact_ticket``."""
    with work_scope(), warehouse.release() as release:
        write_star(release, fact, users, groups)
    release.register_views([*PRIMARY_KEYS, BRIDGE_TABLE])
    return release.read("fact_ticket")
