"""Entry points that train and apply the models on a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from desklake.defaults import HISTORY_END
from desklake.models import breach_risk, forecast, routing
from desklake.models.themes import DEFAULT_NUM_THEMES, discover_themes
from desklake.operators.fact import ticket_fact
from desklake.sources import inputs
from desklake.sources.warehouse import Warehouse


def sla_breach_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HISTORY_END,
) -> DataFrame:
    """Score recent tickets by first-reply SLA breach risk so that high-risk tickets can be prioritized."""
    feed = inputs.ticket_feed(spark, data_dir)
    policy = inputs.sla_targets(spark, data_dir)
    return breach_risk.train_and_score(Warehouse(spark, output), feed, policy, cutoff)


def group_routing_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HISTORY_END,
) -> DataFrame:
    """Predict a group for each recent ticket to reduce misrouting."""
    return routing.train_and_route(
        Warehouse(spark, output),
        ticket_fact(inputs.ticket_feed(spark, data_dir)),
        cutoff,
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2020, 2, 1)
) -> DataFrame:
    """Return a four-week forecast of daily ticket volume per channel, alongside the actual counts."""
    return forecast.demand_forecast(
        ticket_fact(inputs.ticket_feed(spark, data_dir)), start, days=28
    )


def root_cause_themes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    themes: int = DEFAULT_NUM_THEMES,
) -> DataFrame:
    """Report monthly ticket volume per theme, including how many tickets a tag search would miss.

    ``themes`` is the number of themes to discover. Unmatched tickets are counted under a null theme.
    """
    return discover_themes(
        Warehouse(spark, output),
        ticket_fact(inputs.ticket_feed(spark, data_dir)),
        themes,
    )
