"""Customer satisfaction (CSAT) KPIs. Ratings are only available in the raw ticket records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from desklake.functions.time import period_start
from desklake.operators.fact import is_live
from desklake.operators.records import is_well_formed, shred_entity
from desklake.operators.versions import latest_version
from desklake.schemas import Field
from desklake.sources.scratch import materialize

_FIELDS = (
    Field("id", "$.id", "bigint"),
    Field("created_at", "$.created_at", "timestamp"),
    Field("updated_at", "$.updated_at", "timestamp"),
    Field("status", "$.status"),
    Field("group_id", "$.group_id", "bigint"),
    Field("score", "$.satisfaction_rating.score"),
)


def satisfaction(records: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Compute survey counts, response rate and satisfaction rate per group and creation month.

    Tickets are deduplicated to their latest well-formed record, and deleted tickets are excluded.
    """
    valid_records = materialize(shred_entity(records, _FIELDS)).filter(
        is_well_formed() & col("id").isNotNull()
    )
    lowercase_cols = {name: lower(name) for name in ("status", "score")}
    tickets = (
        latest_version(valid_records, arrival=arrival)
        .withColumns(lowercase_cols)
        .filter(is_live())
    )
    counts = tickets.groupBy(
        "group_id", period_start("created_at", "month").alias("month_start")
    ).agg(
        expr("count_if(score IN ('offered', 'good', 'bad'))").alias("asked"),
        expr("count_if(score IN ('good', 'bad'))").alias("rated"),
        expr("count_if(score = 'good')").alias("good"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(rated, asked) AS response_rate",
        "try_divide(good, rated) AS satisfied",
    )
