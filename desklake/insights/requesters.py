"""Requester analyses: repeat contacts and top requesters by ticket volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number

from desklake.functions.time import period_start, whole_seconds
from desklake.operators.fact import distinct_tags
from desklake.operators.sequences import WindowApplier, apply_per_key, previous_row
from desklake.operators.versions import first_per_key
from desklake.sources.scratch import materialize


def repeat_contacts(
    fact: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return tickets that share a tag with a recent ticket from the same requester, with the latest match.

    The latest match immediately precedes the ticket for every tag they share. A one-row lag per tag
    is therefore enough, which avoids a self-join on each requester's tickets.
    """

    def get_latest_matches(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        order_by = ["created_at", "ticket_id"]
        with_previous = apply_window(
            df, ["requester_id", "tag"], order_by, before=previous_row(*order_by)
        )
        recent = with_previous.filter(
            col("created_at") - col("before.created_at") <= lit(within)
        )
        candidates = recent.groupBy("requester_id", *order_by, "before").count()
        return first_per_key(
            candidates, ["requester_id", "ticket_id"], [desc("before")]
        )

    tickets = fact.dropna(subset=["requester_id", "created_at"])
    ticket_tags = tickets.select(
        "ticket_id", "requester_id", "created_at", explode(distinct_tags()).alias("tag")
    )
    return apply_per_key(
        materialize(ticket_tags), "requester_id", get_latest_matches
    ).select(
        "ticket_id",
        "requester_id",
        col("before.ticket_id").alias("previous_ticket_id"),
        whole_seconds("before.created_at", "created_at").alias("gap_seconds"),
        col("count").cast("int").alias("shared_tags"),
    )


def top_requesters(fact: DataFrame, users: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` requesters by tickets opened. ``users`` has one row per ``id``, with ``name``."""
    counts = (
        fact.dropna(subset=["requester_id", "created_at"])
        .groupBy(
            period_start("created_at", "month").alias("month_start"), "requester_id"
        )
        .agg(count("*").alias("tickets"))
    )
    # A window sum would send a whole month to one task; the rank limit prunes rows before its shuffle.
    totals = counts.groupBy("month_start").agg(F.sum("tickets").alias("total"))
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("tickets"), "requester_id")
    )
    top_ranked = counts.withColumn("rank_no", rank).filter(col("rank_no") <= top)
    names = users.selectExpr("id AS requester_id", "name AS requester_name")
    return (
        top_ranked.join(totals, "month_start")
        .join(names, "requester_id", "left")
        .selectExpr(
            "month_start",
            "rank_no",
            "requester_id",
            "requester_name",
            "tickets",
            "tickets / total AS share",
        )
    )
