"""Approximate KPIs from fixed-size sketches, for datasets too large to aggregate exactly at dashboard latency."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from desklake.functions.time import period_start
from desklake.kpis import measures
from desklake.kpis.sla import METRICS
from desklake.operators.fact import distinct_tags, minutes

# Each task builds one sketch per group. Pre-merge them in this many buckets so no single task receives them all.
_MERGE_BUCKETS = 256


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)


def duration_percentiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the exact count and approximate p50, p90 and p99 (within ``rank_error``) per channel and metric."""
    values = fact.select(
        "channel", *[minutes(metric).alias(metric) for metric in METRICS]
    )
    values = values.unpivot("channel", list(METRICS), "metric", "value").filter(
        "value IS NOT NULL"
    )
    estimates = percentile_approx("value", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    summary = values.groupBy("channel", "metric").agg(
        count("*").alias("measured"), estimates.alias("p")
    )
    return summary.selectExpr(
        "channel", "metric", "measured", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def distinct_requesters(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Count tickets and estimate distinct requesters by month, by channel, by both and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels. The
    standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    sketches = (
        fact.dropna(subset=["requester_id", "created_at"])
        .groupBy(period_start("created_at", "month").alias("month_start"), "channel")
        .agg(
            measures.tickets(),
            hll_sketch_agg("requester_id", precision).alias("sketch"),
        )
    )
    cube = sketches.cube("month_start", "channel").agg(
        get(
            lit(["month_channel", "month", "channel", "total"]),
            grouping_id().cast("int"),
        ).alias("level"),
        F.sum("tickets").alias("tickets"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("requesters"),
    )
    return cube.select("level", "month_start", "channel", "tickets", "requesters")


def frequent_tags(
    records: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find the tags that make up at least ``min_share`` of all tag occurrences, in a single pass.

    Counts are accurate to within ``error`` times the total, so tags up to ``2 * error`` below ``min_share`` may appear.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be positive and below min_share")
    cutoff = min_share - error
    # Sketch error is at most 3.5 / sketch_size of the total; top_k bounds how many tags can reach the cutoff.
    sketch_size = math.ceil(3.5 / error)
    top_k = math.ceil(1 / max(cutoff - error, error))
    tags = _with_merge_bucket(records.select(explode(distinct_tags()).alias("tag")))
    bucket_sketches = tags.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(tag, {sketch_size})").alias("sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so empty input, which has no sketch to read, produces no rows.
    merged = bucket_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    return estimates.filter(col("count") >= col("total") * cutoff).toDF(
        "tag", "occurrences", "total_occurrences"
    )
