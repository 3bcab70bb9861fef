"""Deduplication and version history for change feed records.

A ticket *version* is identified by ``id`` and ``updated_at``. A feed may deliver it many times, in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    when,
)

from desklake.functions.time import timestamp_literal
from desklake.operators.sequences import (
    WindowApplier,
    next_row,
    apply_per_key,
    previous_row,
    sum_before,
)

VERSION_KEY = ("id", "updated_at")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the rank limit before the shuffle, so even a hot key shuffles only one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_seen(
    records: DataFrame,
    keys: Sequence[str] = VERSION_KEY,
    arrival: Sequence[str] = ("seq",),
) -> DataFrame:
    """Deduplicate by version, keeping the first record received."""
    return first_per_key(records, keys, arrival)


def dedup_versions(
    records: DataFrame,
    keys: Sequence[str] = VERSION_KEY,
    arrival: Sequence[str] = ("seq",),
) -> DataFrame:
    """Deduplicate like :func:`first_seen`, adding each version's record count as ``copies``."""
    non_key_cols = [name for name in records.columns if name not in keys]
    first_record = min_by(struct(*non_key_cols), struct(*arrival))
    versions = records.groupBy(*keys).agg(
        first_record.alias("first"), count("*").alias("copies")
    )
    return versions.select(*keys, "first.*", "copies")


def latest_version(
    records: DataFrame, key: str = "id", arrival: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest version of each ticket, breaking ties by earliest arrival."""
    return first_per_key(records, [key], [desc_nulls_last("updated_at"), *arrival])


def latest_users(records: DataFrame, arrival: str = "seq") -> DataFrame:
    """Return the latest record for each user, by arrival order since users are not versioned."""
    return first_per_key(records, ["id"], [desc(arrival)])


def changed_since(
    records: DataFrame, start_time: int, column: str = "generated_timestamp"
) -> DataFrame:
    """Select records changed at or after ``start_time`` (epoch seconds), as an incremental export does."""
    return records.filter(col(column) >= start_time)


def _with_validity_intervals(
    versions: DataFrame,
    order_col: str,
    valid_from_col: str,
    attributes: Sequence[str],
    apply_window: WindowApplier,
) -> DataFrame:
    """Number each ID's versions by ``order_col`` and derive their validity intervals from ``valid_from_col``."""
    windowed = apply_window(
        versions,
        ["id"],
        [order_col],
        earlier=sum_before(lit(1)),
        successor=next_row(valid_from_col),
    )
    return windowed.select(
        "id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        col(valid_from_col).alias("valid_from"),
        col("successor")[valid_from_col].alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        *attributes,
    )


def version_history(feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build the SCD Type 2 ticket history, with version numbers and half-open validity intervals."""

    def build_history(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        return _with_validity_intervals(
            first_seen(df), "updated_at", "updated_at", attributes, apply_window
        )

    return apply_per_key(
        feed.select(*VERSION_KEY, "seq", *attributes), "id", build_history
    )


def user_history(feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build the SCD Type 2 user history. The source is unversioned, so each attribute change starts a version."""

    def build_history(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        with_previous = apply_window(
            df.distinct(), ["id"], ["seq"], before=previous_row(*attributes)
        )
        changes = with_previous.filter(
            ~col("before").eqNullSafe(struct(*attributes))
        ).drop("before")
        return _with_validity_intervals(
            changes, "seq", "fetched_at", attributes, apply_window
        )

    return apply_per_key(
        feed.select("id", "seq", "fetched_at", *attributes), "id", build_history
    )


def replay_at(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each ticket's state as of ``cutoff`` with and without late-arriving records.

    ``correction`` is ``missing`` if the ticket had not arrived by the cutoff, ``stale`` if a newer version
    arrived late, and ``none`` otherwise.
    """
    cutoff_ts = timestamp_literal(cutoff)
    state = struct("updated_at", bitwise_not("seq").alias("earliness"), "status")
    states = (
        feed.filter(col("updated_at") < cutoff_ts)
        .groupBy("id")
        .agg(
            F.max(when(col("fetched_at") < cutoff_ts, state)).alias("known"),
            F.max(state).alias("actual"),
        )
    )
    return states.select(
        "id",
        col("known.updated_at").alias("known_updated_at"),
        lower("known.status").alias("known_status"),
        col("actual.updated_at").alias("actual_updated_at"),
        lower("actual.status").alias("actual_status"),
        when(col("known").isNull(), "missing")
        .when(col("known.updated_at") < col("actual.updated_at"), "stale")
        .otherwise("none")
        .alias("correction"),
    )
