"""Build the star schema from the warehouse tables, and the five dashboards from the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from desklake import schemas
from desklake.kpis.dashboards import build_dashboards
from desklake.operators.fact import is_live, ticket_states
from desklake.operators.records import union_batches
from desklake.operators.tables import ticket_records, build_ticket_tables, user_table
from desklake.plans import star
from desklake.plans.load import GROUPS_TABLE
from desklake.plans.logs import job_run, log_run
from desklake.sources.warehouse import Release, Tables, Warehouse

JOB_NAME = "reports"
# The column each dashboard is grouped by, in addition to the month where applicable.
DASHBOARD_DIMENSIONS = {
    "executive": None,
    "operations": "channel",
    "agent": "assignee_id",
    "efficiency": "group_id",
    "analytics": "tag",
}


def write_reports(release: Release, policy: DataFrame, as_of: datetime) -> None:
    """Write the star schema and dashboards to a release, so they are published with their source tables.

    A table that has never been loaded is treated as empty.
    """
    create_df = release.spark.createDataFrame
    tables = build_ticket_tables(create_df([], schemas.TICKET_FEED_SCHEMA).limit(0))
    tables["users"] = user_table(create_df([], schemas.USER_FEED_SCHEMA).limit(0))
    tables[GROUPS_TABLE] = create_df([], schemas.GROUP_SCHEMA).limit(0)
    tables |= {name: release.read(name) for name in tables if name in release}
    star.write_star(
        release,
        ticket_states(ticket_records(tables)).filter(is_live()),
        tables["users"],
        tables[GROUPS_TABLE],
    )

    fact = star.as_fact(release.read("fact_ticket"))
    dashboards = build_dashboards(
        fact, policy, release.read("dim_group"), as_of, release.read(star.BRIDGE_TABLE)
    )
    for name, df in dashboards.items():
        release.replace(name, df)


def rebuild_reports(
    warehouse: Warehouse, policy: DataFrame, as_of: datetime
) -> DataFrame:
    """Rebuild and publish the reports from the current warehouse tables, and return the dashboard metrics."""
    with job_run(warehouse, JOB_NAME) as release:
        write_reports(release, policy, as_of)
        log_run(
            release, JOB_NAME, "loaded", {"fact_ticket": release.read("fact_ticket")}
        )
    return read_dashboard_metrics(release)


def read_dashboard_metrics(tables: Tables) -> DataFrame:
    """Unpivot the five published dashboards to one row per metric value, with agent and group names."""
    metric_dfs = []
    for dashboard, dimension in DASHBOARD_DIMENSIONS.items():
        df = tables.read(f"view_{dashboard}").withColumnRenamed(
            "group_name", "member_name"
        )
        if dashboard == "agent":
            agents = tables.read("dim_user").selectExpr(
                "id AS assignee_id", "name AS member_name"
            )
            df = df.join(agents.join(df, dimension, "left_semi"), dimension, "left")
        label_cols = [
            name for name in ("month_start", "member_name") if name in df.columns
        ]
        metric_exprs = [
            f"'{name}', double({name})"
            for name in df.columns
            if name not in (dimension, *label_cols)
        ]
        stack_expr = f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (measure, figure)"
        metric_dfs.append(
            df.selectExpr(
                f"'{dashboard}' AS dashboard",
                f"string({dimension or 'NULL'}) AS member",
                *label_cols,
                stack_expr,
            )
        )
    return union_batches(*metric_dfs).select(
        "dashboard", "member", "month_start", "measure", "member_name", "figure"
    )
