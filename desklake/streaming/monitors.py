"""Streaming monitors on the ticket feed: windowed volume, SLA alerts and requester bursts.

Each table converges to the same result regardless of batch boundaries, arrival order, duplicates or restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, when
from pyspark.sql.streaming import StreamingQuery

from desklake.functions.time import whole_minutes, window_start
from desklake.kpis.sla import find_breaches
from desklake.operators.fact import is_live, ticket_states
from desklake.operators.sequences import WindowApplier, max_before, apply_per_key
from desklake.operators.versions import first_per_key
from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Release, Warehouse, range_layout
from desklake.streaming.cycles import (
    DEFAULT_TRIGGER_INTERVAL,
    TIME_RANGE_BITS,
    StateTable,
    start_micro_batch_query,
)

VOLUME_TABLE = "window_volume"
ALERTS_TABLE = "sla_alerts"
BURSTS_TABLE = "requester_bursts"

_CHANGES_STATE = StateTable(
    "window_changes",
    ("id", "window_start", "updated_at", "channel"),
    time="window_start",
)
_OPENINGS_STATE = StateTable(
    "requester_openings", ("id", "created_at", "requester_id"), time="created_at"
)
_SESSIONS_TABLE = "requester_sessions"


def start_window_volume(
    changes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
    minutes: int = 45,
) -> StreamingQuery:
    """Maintain ``window_volume``: distinct change and ticket counts per ``updated_at`` window and channel.

    Late data can affect any window, so each micro-batch increments the stored counts instead of recomputing them.
    """
    group_keys = ["window_start", "channel"]

    def process_batch(release: Release, batch_df: DataFrame, _batch_id: int) -> None:
        existing_changes = materialize(_CHANGES_STATE.lookup(release, batch_df))
        new_changes = _CHANGES_STATE.add(release, batch_df.distinct(), existing_changes)
        # Count a ticket as new to a window and channel only if all of its changes in that group are new.
        partial_counts = (
            new_changes.withColumn("new", lit(1))
            .unionByName(existing_changes.withColumn("new", lit(0)))
            .groupBy(*group_keys, "id")
            .agg(F.sum("new").alias("changes"), F.min("new").alias("tickets"))
            .filter("changes > 0")
            .drop("id")
        )
        window_keys = BatchKeys(new_changes.select("window_start"))
        if VOLUME_TABLE in release:
            partial_counts = partial_counts.unionByName(
                release.read(VOLUME_TABLE, window_keys)
            )
        counts = partial_counts.groupBy(*group_keys).agg(
            F.sum("changes").alias("changes"), F.sum("tickets").alias("tickets")
        )
        release.upsert(
            VOLUME_TABLE,
            counts,
            ["window_start"],
            window_keys,
            range_layout("window_start", TIME_RANGE_BITS),
        )

    activity = changes.select(
        "id",
        "updated_at",
        lower("via.channel").alias("channel"),
        window_start("updated_at", minutes).alias("window_start"),
    )
    return start_micro_batch_query(
        activity, warehouse, checkpoint, process_batch, cycle
    )


def start_sla_alerts(
    changes: DataFrame,
    policy: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain ``sla_alerts``: the earliest change showing an SLA breach for each ticket and metric."""
    key_columns = ["ticket_id", "metric"]

    def process_batch(release: Release, batch_df: DataFrame, _batch_id: int) -> None:
        alerts = first_per_key(batch_df, key_columns, ["seen_at", "seq"])
        if ALERTS_TABLE in release:
            existing_alerts = release.read(
                ALERTS_TABLE, BatchKeys(batch_df.select(*key_columns))
            )
            already_alerted = expr(
                """new.ticket_id = raised.ticket_id AND new.metric = raised.metric
                   AND (raised.seen_at, raised.seq) <= (new.seen_at, new.seq)"""
            )
            alerts = alerts.alias("new").join(
                existing_alerts.alias("raised"), already_alerted, "left_anti"
            )
        release.upsert(ALERTS_TABLE, materialize(alerts), key_columns)

    states = ticket_states(changes, carry=["seq"]).filter(is_live())
    breaches = find_breaches(
        states, policy, age=whole_minutes("created_at", "updated_at")
    ).selectExpr(
        *key_columns, "updated_at AS seen_at", "actual_minutes", "target_minutes", "seq"
    )
    return start_micro_batch_query(
        breaches, warehouse, checkpoint, process_batch, cycle
    )


def merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each requester's intervals ``(started_at, ended_at, openings)`` that are at most ``gap`` apart."""
    partition_keys = ["requester_id"]
    order_by = ["started_at"]
    aggregations = [
        F.max("ended_at").alias("ended_at"),
        F.sum("openings").alias("openings"),
    ]

    def sessionize(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        with_previous_end = apply_window(
            df.groupBy(*partition_keys, *order_by).agg(*aggregations),
            partition_keys,
            order_by,
            reach=max_before(col("ended_at")),
        )
        is_session_start = col("reach").isNull() | (
            col("started_at") - col("reach") > lit(gap)
        )
        with_session_start = with_previous_end.withColumn(
            "own_start", when(is_session_start, col("started_at"))
        )
        with_last_start = apply_window(
            with_session_start,
            partition_keys,
            order_by,
            last_start=max_before(col("own_start")),
        )
        return with_last_start.groupBy(
            *partition_keys, coalesce("own_start", "last_start").alias("started_at")
        ).agg(*aggregations)

    return apply_per_key(intervals, "requester_id", sessionize)


def start_requester_bursts(
    changes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    cycle: str | None = DEFAULT_TRIGGER_INTERVAL,
    gap: timedelta = timedelta(minutes=30),
    min_openings: int = 3,
) -> StreamingQuery:
    """Maintain ``requester_bursts``: sessions of at least ``min_openings`` tickets, with ``gap`` as the session gap.

    Smaller sessions are also stored, because a late ticket can turn one into a burst or merge two sessions. Each
    micro-batch merges its new tickets only with nearby stored sessions, not with the requester's full history.
    """
    key_columns = ["requester_id", "started_at"]

    def process_batch(release: Release, batch_df: DataFrame, _batch_id: int) -> None:
        new_openings = _OPENINGS_STATE.add(
            release, batch_df.distinct(), _OPENINGS_STATE.lookup(release, batch_df)
        )
        intervals = new_openings.selectExpr(
            "requester_id",
            "created_at AS started_at",
            "created_at AS ended_at",
            "1L AS openings",
        )
        if _SESSIONS_TABLE in release:
            time_bounds = new_openings.groupBy("requester_id").agg(
                (F.min("created_at") - lit(gap)).alias("low"),
                (F.max("created_at") + lit(gap)).alias("high"),
            )
            nearby_sessions = release.read(
                _SESSIONS_TABLE, BatchKeys(new_openings.select("requester_id"))
            )
            nearby_sessions = nearby_sessions.join(
                materialize(time_bounds), "requester_id"
            ).filter("ended_at >= low AND started_at <= high")
            intervals = materialize(
                intervals.unionByName(nearby_sessions.select(*intervals.columns))
            )
        affected_keys = BatchKeys(intervals.select(*key_columns))
        sessions = materialize(merge_sessions(intervals, gap))
        release.upsert(_SESSIONS_TABLE, sessions, key_columns, affected_keys)
        release.upsert(
            BURSTS_TABLE,
            sessions.filter(col("openings") >= min_openings),
            key_columns,
            affected_keys,
        )

    return start_micro_batch_query(
        changes.select("id", "requester_id", "created_at").dropna(),
        warehouse,
        checkpoint,
        process_batch,
        cycle,
    )
