"""Entry points that run the standard KPI reports on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from desklake.defaults import REPORT_TIME
from desklake.functions.time import period_start
from desklake.kpis import (
    agents,
    approximate,
    dashboards,
    durations,
    satisfaction,
    sla,
    slicing,
    staffing,
    volume,
)
from desklake.operators.fact import ticket_fact
from desklake.operators.opening_hours import OpeningHours
from desklake.operators.records import snapshot_records
from desklake.operators.versions import latest_users
from desklake.sources import inputs
from desklake.sources.warehouse import Warehouse


def _load_ticket_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_fact(inputs.ticket_feed(spark, data_dir))


def kpi_ticket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly created and resolved counts per channel, and how many of the created tickets are still open."""
    weekly = volume.ticket_volume(
        _load_ticket_fact(spark, data_dir), "week", by=["channel"]
    )
    return weekly.withColumnRenamed("period", "week_start")


def kpi_backlog_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each group's end-of-day backlog for every day."""
    daily = volume.backlog_trend(
        _load_ticket_fact(spark, data_dir), as_of, "day", by=["group_id"]
    )
    return daily.withColumnRenamed("period", "report_date")


def kpi_backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the age distribution of open tickets by priority."""
    return volume.backlog_aging(
        _load_ticket_fact(spark, data_dir), as_of, by=["priority"]
    )


def kpi_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of ticket volume and its service times."""
    return volume.channel_mix(_load_ticket_fact(spark, data_dir))


def kpi_demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket arrivals by channel and hour of the week, for shift planning."""
    return volume.demand_pattern(_load_ticket_fact(spark, data_dir), by=["channel"])


def kpi_sla_compliance(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return reply and resolution SLA compliance by priority, in both calendar and business time."""
    policy = inputs.sla_targets(spark, data_dir)
    return sla.sla_compliance(
        _load_ticket_fact(spark, data_dir), policy, as_of, by=["priority"]
    )


def kpi_sla_breaches(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 500 worst SLA breaches by minutes over target."""
    return sla.worst_breaches(
        _load_ticket_fact(spark, data_dir),
        inputs.sla_targets(spark, data_dir),
        as_of,
        limit=500,
    )


def sla_countdown(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the time remaining on active SLA targets, as a work queue for preventing breaches."""
    return sla.time_to_breach(
        _load_ticket_fact(spark, data_dir), inputs.sla_targets(spark, data_dir), as_of
    )


def rolling_reply_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's first reply SLA compliance over a rolling 28-day window."""
    policy = inputs.sla_targets(spark, data_dir)
    return sla.rolling_reply_compliance(
        _load_ticket_fact(spark, data_dir), policy, days=28, by=["group_id"]
    )


def kpi_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of first reply times by creation month and priority."""
    fact = _load_ticket_fact(spark, data_dir).withColumn(
        "month_start", period_start("created_at", "month")
    )
    return durations.first_response(fact, by=["month_start", "priority"])


def kpi_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of first and full resolution times by group."""
    return durations.resolution_time(
        _load_ticket_fact(spark, data_dir), by=["group_id"]
    )


def kpi_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reopen rate by group and priority."""
    return durations.reopen_rate(
        _load_ticket_fact(spark, data_dir), by=["group_id", "priority"]
    )


def kpi_first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first contact resolution rate by group and channel."""
    return durations.first_contact_resolution(
        _load_ticket_fact(spark, data_dir), by=["group_id", "channel"]
    )


def kpi_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the satisfaction ratings in a ticket snapshot by group and month."""
    records = snapshot_records(inputs.snapshot_files(spark, data_dir), "tickets")
    return satisfaction.satisfaction(records, arrival=["pair_id", "pos"])


def resolution_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the share of each monthly cohort resolved within 1, 3, 7 and 30 days."""
    return durations.resolution_cohorts(_load_ticket_fact(spark, data_dir), as_of)


def kpi_agent_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assigned and closed ticket counts per agent."""
    return agents.agent_productivity(
        _load_ticket_fact(spark, data_dir),
        latest_users(inputs.user_feed(spark, data_dir)),
    )


def kpi_agent_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return monthly closures per agent, including months with no activity."""
    monthly = agents.agent_trend(_load_ticket_fact(spark, data_dir), as_of, "month")
    return monthly.withColumnRenamed("period", "month_start")


def agent_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's median resolution time with their group's to identify coaching needs."""
    return agents.peer_comparison(_load_ticket_fact(spark, data_dir))


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume and service times overall, per group and per agent within each group."""
    return slicing.drilldown(
        _load_ticket_fact(spark, data_dir),
        {"group": "group_id", "agent": "assignee_id"},
    )


def slice_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email, web and chat tickets tagged vpn, login or vip, above low priority, from April to December 2019."""
    tickets = slicing.slice_tickets(
        _load_ticket_fact(spark, data_dir),
        start=datetime(2019, 4, 1),
        end=datetime(2020, 1, 1),
        tags=["vpn", "login", "vip"],
        priority=["urgent", "high", "normal"],
        channel=["email", "web", "chat"],
    )
    return tickets.select(
        "ticket_id",
        "created_at",
        "status",
        "priority",
        "channel",
        "group_id",
        "assignee_id",
    )


def view_executive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the executive dashboard: ticket volume, backlog and SLA compliance by month."""
    table = dashboards.executive(
        _load_ticket_fact(spark, data_dir), inputs.sla_targets(spark, data_dir), as_of
    )
    return Warehouse(spark, output).publish("view_executive", table)


def view_operations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the operations dashboard: mean durations, SLA breaches and backlog aging by channel."""
    table = dashboards.operations(
        _load_ticket_fact(spark, data_dir), inputs.sla_targets(spark, data_dir), as_of
    )
    return Warehouse(spark, output).publish("view_operations", table)


def view_agent(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the agent dashboard: workload, reply time, reopen rate and closure trend by agent."""
    return Warehouse(spark, output).publish(
        "view_agent", dashboards.agent(_load_ticket_fact(spark, data_dir), as_of)
    )


def view_efficiency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the efficiency dashboard: mean wait times, replies and assignments per ticket, by group."""
    table = dashboards.efficiency(
        _load_ticket_fact(spark, data_dir), inputs.support_groups(spark, data_dir)
    )
    return Warehouse(spark, output).publish("view_efficiency", table)


def view_analytics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the analytics dashboard: monthly trends by tag."""
    return Warehouse(spark, output).publish(
        "view_analytics", dashboards.analytics(_load_ticket_fact(spark, data_dir))
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish all five dashboards together from one pass over the feed, and return their row counts."""
    policy = inputs.sla_targets(spark, data_dir)
    groups = inputs.support_groups(spark, data_dir)
    return dashboards.publish_dashboards(
        Warehouse(spark, output),
        _load_ticket_fact(spark, data_dir),
        policy,
        groups,
        as_of,
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 reply and resolution times by channel."""
    return approximate.duration_percentiles(_load_ticket_fact(spark, data_dir))


def approx_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct requester counts by month and channel."""
    return approximate.distinct_requesters(_load_ticket_fact(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags estimated to make up at least 1% of tag occurrences across all feed records."""
    return approximate.frequent_tags(inputs.ticket_feed(spark, data_dir))


def sla_business_deadlines(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each open ticket's SLA deadline in business hours, and whether it is overdue."""
    hours = OpeningHours(inputs.business_calendar(spark, data_dir))
    return sla.business_deadlines(
        _load_ticket_fact(spark, data_dir),
        inputs.sla_targets(spark, data_dir),
        hours,
        as_of,
    )


def agent_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's weekly share of shift time spent on tickets, and time worked outside shifts."""
    return staffing.utilization(
        inputs.agent_shifts(spark, data_dir), inputs.work_log(spark, data_dir)
    )


def staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agents required to meet reply targets with agents scheduled, per group and hour of the week."""
    hours = OpeningHours(inputs.business_calendar(spark, data_dir))
    time_sheets = inputs.work_log(spark, data_dir), inputs.agent_shifts(spark, data_dir)
    return staffing.staffing_plan(
        _load_ticket_fact(spark, data_dir),
        inputs.sla_targets(spark, data_dir),
        hours,
        *time_sheets,
    )
