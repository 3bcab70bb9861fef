"""Tag co-occurrence and volume spikes for root cause analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    to_date,
    unix_date,
    zeroifnull,
)

from desklake.operators.fact import distinct_tags
from desklake.sources.scratch import materialize

# Maximum number of a ticket's tags that one task pairs with its remaining tags.
_TAGS_PER_BUCKET = 128


def tag_pairs(fact: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_tickets`` tickets, with their ``lift``.

    Avoids a self-join on tickets. Identical tag sets are deduplicated and tags below the minimum support
    are pruned before pairs are generated within each set. Large sets are bucketed across tasks to limit skew.
    """
    tag_sets = fact.groupBy(sort_array(distinct_tags()).alias("tags")).agg(
        count("*").alias("weight")
    )
    tag_sets = materialize(tag_sets.withColumn("set_id", monotonically_increasing_id()))
    with_bucket_count = tag_sets.withColumn(
        "lanes", ceil((array_size("tags") - 1) / _TAGS_PER_BUCKET).cast("int")
    )
    exploded_tags = with_bucket_count.select(
        "set_id", "weight", "lanes", explode("tags").alias("tag")
    )
    tag_counts = exploded_tags.groupBy("tag").agg(F.sum("weight").alias("tickets"))
    frequent_tags = materialize(tag_counts.filter(col("tickets") >= min_tickets))

    buckets = (
        exploded_tags.filter("lanes > 0")
        .join(frequent_tags, "tag", "left_semi")
        .withColumn("lane", explode(sequence(lit(1), "lanes")))
        .groupBy("set_id", "weight", "lanes", "lane")
        .agg(sort_array(collect_list("tag")).alias("tags"))
    )
    pairs = (
        buckets.filter("lane < size(tags)")
        .selectExpr(
            "weight", "tags", "explode(sequence(lane, size(tags) - 1, lanes)) AS i"
        )
        .selectExpr(
            "weight",
            "element_at(tags, i) AS tag_a",
            "slice(tags, i + 1, size(tags) - i) AS later",
        )
        .selectExpr("weight", "tag_a", "explode(later) AS tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("weight").alias("tickets"))
        .filter(col("tickets") >= min_tickets)
    )
    total_tickets = tag_sets.agg(F.sum("weight")).scalar()
    lift = (col("tickets") / col("tickets_a")) * (total_tickets / col("tickets_b"))
    return (
        pairs.join(frequent_tags.toDF("tag_a", "tickets_a"), "tag_a")
        .join(frequent_tags.toDF("tag_b", "tickets_b"), "tag_b")
        .select(
            "tag_a", "tag_b", "tickets", "tickets_a", "tickets_b", lift.alias("lift")
        )
    )


def volume_spikes(
    fact: DataFrame, days: int = 28, factor: int = 4, min_tickets: int = 3
) -> DataFrame:
    """Return dates when a tag's ticket count exceeded ``factor`` times its daily mean over the preceding ``days``."""
    daily_counts = (
        fact.filter("created_at IS NOT NULL")
        .select(
            explode(distinct_tags()).alias("tag"),
            to_date("created_at").alias("report_date"),
        )
        .groupBy("tag", "report_date")
        .agg(count("*").alias("tickets"))
    )
    lookback_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-days, -1)
    )
    with_prior = daily_counts.withColumn(
        "prior_tickets", zeroifnull(F.sum("tickets").over(lookback_window))
    )
    tickets = col("tickets")
    prior_tickets = col("prior_tickets")
    spikes = with_prior.filter(
        (tickets >= min_tickets) & (tickets * days > prior_tickets * factor)
    )
    return spikes.withColumn("baseline", prior_tickets / days)
