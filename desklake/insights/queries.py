"""Entry points that run the standard analyses on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from desklake.defaults import REPORT_TIME
from desklake.insights import history, links, requesters, tags
from desklake.operators.fact import current_states, ticket_fact
from desklake.operators.versions import latest_users
from desklake.sources.inputs import ticket_feed, user_feed


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of observed transitions from each ticket status."""
    return history.status_transitions(ticket_feed(spark, data_dir))


def time_in_status(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the time each ticket has spent in each status."""
    return history.time_in_status(ticket_feed(spark, data_dir), as_of)


def backlog_by_status_history(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the end-of-day backlog by status. Tickets leave it when resolved and re-enter when reopened."""
    return history.backlog_by_status(ticket_feed(spark, data_dir), as_of)


def group_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket handoffs between groups, including bounces back to an earlier group."""
    return history.group_handoffs(ticket_feed(spark, data_dir))


def agent_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's peak and current workload."""
    return history.agent_peak_load(ticket_feed(spark, data_dir))


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that share a tag with one the same requester opened in the preceding seven days."""
    return requesters.repeat_contacts(ticket_fact(ticket_feed(spark, data_dir)))


def top_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten requesters by ticket count for each month."""
    users = latest_users(user_feed(spark, data_dir))
    return requesters.top_requesters(
        ticket_fact(ticket_feed(spark, data_dir)), users, top=10
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring tag pairs, which may indicate a common root cause."""
    return tags.tag_pairs(ticket_fact(ticket_feed(spark, data_dir)))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a tag's ticket volume spiked, for example during an outage."""
    return tags.volume_spikes(ticket_fact(ticket_feed(spark, data_dir)))


def problem_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impact metrics for each problem to help prioritize fixes."""
    return links.problem_impact(ticket_fact(ticket_feed(spark, data_dir)))


def followup_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticket to the root of its follow-up chain."""
    return links.followup_chains(current_states(ticket_feed(spark, data_dir)))


def linked_ticket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to a cluster of linked tickets to avoid double-counting an issue."""
    return links.ticket_clusters(current_states(ticket_feed(spark, data_dir)))
