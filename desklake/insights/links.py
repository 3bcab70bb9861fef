"""Analyses of linked tickets: problem incidents, follow-ups and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    zeroifnull,
)

from desklake.operators.fact import minutes
from desklake.operators.graph import connected_components, find_roots
from desklake.sources.scratch import materialize


def problem_impact(fact: DataFrame) -> DataFrame:
    """Aggregate incidents, affected requesters and organizations, and wait time per referenced problem."""
    columns = (
        "ticket_id",
        "problem_id",
        "status",
        "is_resolved",
        "requester_id",
        "organization_id",
        "created_at",
    )
    fact = materialize(fact.select(*columns, minutes("requester_wait")))
    impact = (
        fact.filter("problem_id IS NOT NULL")
        .groupBy("problem_id")
        .agg(
            count("*").alias("incidents"),
            count_if(~col("is_resolved")).alias("open_incidents"),
            count_distinct("requester_id").alias("requesters"),
            count_distinct("organization_id").alias("organizations"),
            F.min("created_at").alias("first_incident_at"),
            F.max("created_at").alias("last_incident_at"),
            zeroifnull(F.sum(minutes("requester_wait"))).alias("wait_minutes"),
        )
    )
    problems = fact.selectExpr(
        "ticket_id AS problem_id", "true AS found", "status AS problem_status"
    )
    return impact.join(problems, "problem_id", "left").selectExpr(
        "problem_id",
        "found IS NOT NULL AS problem_found",
        "problem_status",
        *impact.columns[1:],
    )


def _filter_resolvable_links(
    links: DataFrame, join_key: str, tickets: DataFrame
) -> DataFrame:
    """Keep the links whose ``join_key`` column references a ticket in ``tickets``."""
    ticket_ids = tickets.select(col("ticket_id").alias(join_key))
    return links.join(ticket_ids, join_key, "left_semi").select(*links.columns)


def followup_chains(states: DataFrame) -> DataFrame:
    """Return the parent, root and depth in the follow-up chain for each current ticket state.

    A ticket that is part of a cycle, or descends from one, is flagged ``circular`` and has no root.
    """
    tickets = materialize(
        states.selectExpr(
            "ticket_id",
            "IF(source_rel = 'follow_up', source_ticket_id, NULL) AS parent",
        )
    )
    roots = find_roots(
        _filter_resolvable_links(tickets.toDF("node", "parent"), "parent", tickets)
    )
    return tickets.join(roots, col("ticket_id") == col("node"), "left").selectExpr(
        "ticket_id",
        "IF(node IS NULL, NULL, parent) AS parent_id",
        "IF(node IS NULL, ticket_id, root) AS root_id",
        "IF(node IS NULL, 0, int(depth)) AS depth",
        "node IS NOT NULL AND root IS NULL AS circular",
    )


def ticket_clusters(states: DataFrame) -> DataFrame:
    """Label each current ticket state with the smallest ticket id and the size of its connected component."""
    tickets = materialize(states.select("ticket_id", "problem_id", "source_ticket_id"))
    links = tickets.select(
        "ticket_id", explode(array("problem_id", "source_ticket_id")).alias("linked")
    )
    components = connected_components(
        _filter_resolvable_links(links, "linked", tickets)
    )
    sizes = materialize(components.groupBy("root").agg((count("*") + 1).alias("size")))
    clustered = components.join(sizes, "root").unionByName(
        sizes.withColumn("node", col("root"))
    )
    return tickets.join(clustered, col("ticket_id") == col("node"), "left").selectExpr(
        "ticket_id",
        "coalesce(root, ticket_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
