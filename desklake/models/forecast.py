"""Forecast daily ticket volume per channel.

``ago`` is the number of days before the forecast starts: 1 is the last historical day and 0 the first forecast day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    to_date,
    when,
)

# Exponential decay half-lives, in days. The level drifts faster than the weekly seasonality.
LEVEL_HALF_LIFE = 42
SEASONALITY_HALF_LIFE = 364

# Pseudocount per weekday, which shrinks the seasonality of low-volume channels towards uniform.
_UNIFORM_WEEKDAY_PRIOR = 1.0


def _daily_counts(fact: DataFrame, start: date, days: int) -> DataFrame:
    """Count daily tickets per channel with ``history`` (its length in days), zero-filling the forecast days."""
    days_ago = datediff(lit(start), to_date("created_at"))
    daily = (
        fact.filter(days_ago > -days)
        .groupBy("channel", days_ago.alias("ago"))
        .agg(count("*").alias("tickets"))
    )
    with_history = daily.withColumn(
        "history", F.max("ago").over(Window.partitionBy("channel"))
    ).filter("history > 0")
    # Explode each channel's oldest row across the forecast horizon so that days without tickets get a row.
    day_offsets = expr(
        f"IF(ago = history, array_append(sequence({1 - days}, 0), ago), array(ago))"
    )
    return (
        with_history.withColumn("day", explode(day_offsets))
        .groupBy("channel", "history", "day")
        .agg(expr("sum(IF(day = ago, tickets, 0))").alias("tickets"))
        .withColumnRenamed("day", "ago")
    )


def _decayed_count(half_life: int) -> Column:
    """Return the daily ticket count with exponential decay applied. Forecast days have zero weight."""
    return when(
        col("ago") > 0, col("tickets") * F.pow(0.5, (col("ago") - 1) / half_life)
    ).otherwise(0)


def demand_forecast(fact: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts for ``days`` days from ``start``, per previously seen channel.

    The forecast is the channel's level times its day-of-week factor. Both use exponentially weighted means of
    the ticket counts before ``start``, treating days without tickets as zeros.
    """
    by_channel = Window.partitionBy("channel")
    by_weekday = Window.partitionBy("channel", pmod("ago", 7))
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    total_weight = (1 - F.pow(decay, "history")) / (1 - decay)
    level = F.sum(_decayed_count(LEVEL_HALF_LIFE)).over(by_channel) / total_weight
    weekday_total, channel_total = (
        F.sum(_decayed_count(SEASONALITY_HALF_LIFE)).over(window)
        for window in (by_weekday, by_channel)
    )
    seasonality = (weekday_total + _UNIFORM_WEEKDAY_PRIOR) / (
        channel_total / 7 + _UNIFORM_WEEKDAY_PRIOR
    )

    forecasts = (
        _daily_counts(fact, start, days)
        .withColumn("forecast", level * seasonality)
        .filter("ago <= 0")
    )
    report_date = date_sub(lit(start), "ago").alias("report_date")
    return forecasts.select(
        "channel", report_date, col("tickets").alias("actual"), "forecast"
    )
