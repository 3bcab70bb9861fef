"""Audit reports for refresh runs: row count reconciliation, load outcomes, cursors and ingestion lag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    to_date,
    zeroifnull,
)

from desklake.functions.time import whole_minutes
from desklake.operators.percentiles import summarize_distribution
from desklake.operators.records import union_batches
from desklake.operators.sequences import (
    WindowApplier,
    with_global_measures,
    max_before,
    min_after,
    apply_per_key,
    sum_before,
)
from desklake.operators.tables import row_counts
from desklake.operators.versions import first_seen
from desklake.sources.scratch import materialize


def _ticket_feed_counts(feed: DataFrame) -> DataFrame:
    with_tag_counts = feed.withColumn("tag_rows", zeroifnull(array_size("tags")))
    counts_by_version = with_tag_counts.groupBy("id", "updated_at").agg(
        count("*").alias("delivered"),
        F.sum("tag_rows").alias("tags_delivered"),
        min_by("tag_rows", "seq").alias("tag_rows"),
    )
    counts_by_ticket = counts_by_version.groupBy("id").agg(
        F.sum("delivered").alias("delivered"),
        count("*").alias("versions"),
        lit(1).alias("current"),
        F.sum("tags_delivered").alias("tags_delivered"),
        F.sum("tag_rows").alias("tags_versions"),
        max_by("tag_rows", "updated_at").alias("tags_current"),
    )
    totals = counts_by_ticket.select(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts_by_ticket.columns[1:]]
    )
    return totals.selectExpr("""stack(4, 'tickets', delivered, versions, current,
                    'ticket_metrics', delivered, versions, current,
                    'via', delivered, versions, current,
                    'tags', tags_delivered, tags_versions, tags_current
           ) AS (table_name, delivered, versions, current)""")


def _user_feed_counts(feed: DataFrame) -> DataFrame:
    counts_by_user = feed.groupBy("id").agg(
        count("*").alias("delivered"), count_distinct("seq").alias("versions")
    )
    return counts_by_user.selectExpr(
        "'users' AS table_name",
        "zeroifnull(sum(delivered)) AS delivered",
        "zeroifnull(sum(versions)) AS versions",
        "count(*) AS current",
    )


def row_count_reconcile(
    ticket_feed: DataFrame, user_feed: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the source, duplicate, superseded and loaded row counts of each warehouse table.

    The first three are computed from the feeds and the last independently from ``tables``, so a
    non-zero ``difference`` means that a load dropped rows or added extra ones.
    """
    feed_counts = _ticket_feed_counts(ticket_feed).unionByName(
        _user_feed_counts(user_feed)
    )
    return feed_counts.join(row_counts(tables), "table_name", "left").selectExpr(
        "table_name",
        "delivered AS source_rows",
        "delivered - versions AS repeated_rows",
        "versions - current AS superseded_rows",
        "zeroifnull(row_count) AS loaded_rows",
        "current - zeroifnull(row_count) AS difference",
    )


def _versions_per_run(rows: DataFrame, along: WindowApplier) -> DataFrame:
    """Return the latest incoming (``offered``) and prior (``held``) version per id and run, flagging ``known`` ids."""
    run_versions = rows.groupBy("id", "table_name", "run_id").agg(
        count("*").alias("rows_read"), F.max("updated_at").alias("offered")
    )
    prior_run_measures = {
        "runs_before": sum_before(lit(1)),
        "held": max_before(col("offered")),
    }
    return along(
        run_versions, ["id", "table_name"], ["run_id"], **prior_run_measures
    ).withColumn("known", col("runs_before") > 0)


def run_audit(ticket_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Count the rows read, inserted, updated and skipped for each run and table.

    A ticket is updated only by a version newer than all previous ones. Users are effectively versioned by run.
    """
    feeds = union_batches(
        ticket_feed.selectExpr("'tickets' AS table_name", "id", "run_id", "updated_at"),
        user_feed.selectExpr("'users' AS table_name", "id", "run_id"),
    )
    run_versions = apply_per_key(feeds, "id", _versions_per_run)
    counts_by_run = run_versions.groupBy("run_id", "table_name").agg(
        F.sum("rows_read").alias("rows_read"),
        expr("count_if(NOT known)").alias("inserted"),
        expr("count_if(known AND (table_name = 'users' OR offered > held))").alias(
            "updated"
        ),
    )
    return counts_by_run.selectExpr(
        "*",
        "rows_read - inserted - updated AS skipped",
        "IF(inserted + updated = 0, 'no_change', 'changed') AS outcome",
    )


def cursor_history(feed: DataFrame, initial_cursor: int) -> DataFrame:
    """Return each run's start and end export cursor, and count the rows that the cursor alone would have missed.

    The cursor is the high-water mark of ``generated_timestamp`` and is never less than ``initial_cursor``.
    """
    runs = materialize(
        feed.groupBy("run_id").agg(F.max("generated_timestamp").alias("newest"))
    )
    cursors = with_global_measures(
        runs, ["run_id"], reached=max_before(col("newest"))
    ).select(
        "run_id",
        greatest(lit(initial_cursor), "reached").alias("start_cursor"),
        greatest(lit(initial_cursor), "reached", "newest").alias("end_cursor"),
    )
    deduplicated = feed.select("seq", "run_id", "generated_timestamp").distinct()
    return (
        deduplicated.join(cursors, "run_id")
        .groupBy("run_id", "start_cursor", "end_cursor")
        .agg(
            count("*").alias("delivered"),
            expr("count_if(generated_timestamp < start_cursor)").alias("behind_cursor"),
            expr("count_if(generated_timestamp IS NULL)").alias("unstamped"),
        )
    )


def refresh_lag(feed: DataFrame, cycle_minutes: int = 45) -> DataFrame:
    """Summarize ingestion lag in minutes per fetch date, with counts of late and out-of-order versions."""

    def with_newer_seq(rows: DataFrame, along: WindowApplier) -> DataFrame:
        return along(
            first_seen(rows), ["id"], ["updated_at"], newer_seq=min_after(col("seq"))
        )

    lags = apply_per_key(
        feed.select("id", "updated_at", "seq", "fetched_at"), "id", with_newer_seq
    ).withColumns(
        {
            "fetch_date": to_date("fetched_at"),
            "lag": greatest(whole_minutes("updated_at", "fetched_at"), lit(0)),
        }
    )
    count_conditions = {
        "late": col("lag") > cycle_minutes,
        "out_of_order": col("newer_seq") < col("seq"),
    }
    return summarize_distribution(
        lags, ["fetch_date"], "lag", {"p90_lag": 0.9}, count_conditions
    ).selectExpr(
        "fetch_date",
        "measured AS versions",
        "late",
        "out_of_order",
        "mean AS mean_lag",
        "p90_lag",
        "maximum AS max_lag",
    )
