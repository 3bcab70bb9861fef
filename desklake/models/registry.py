"""Persist trained models alongside the warehouse tables so that later refreshes can score with them."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from desklake.sources.warehouse import Release, Warehouse

MODELS_TABLE = "models"


def save_model(
    release: Release, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a model and register it in ``models`` with its metrics: one row of ``metric``, ``value``, ``tickets``."""
    model_dir = f"_models/{name}/{uuid.uuid4().hex}"
    entry = metrics.select(
        lit(name).alias("name"),
        lit(release.number).cast("bigint").alias("release"),
        lit(model_dir).alias("folder"),
        "metric",
        col("value").cast("double"),
        "tickets",
    )
    release.append(MODELS_TABLE, entry)
    model.save(f"{release.root}/{model_dir}")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model registered under ``name``."""
    entries = warehouse.read(MODELS_TABLE).filter(col("name") == name)
    model_dir = entries.agg(max_by("folder", "release")).first()[0]
    if model_dir is None:
        raise KeyError(f"no model {name!r} in {warehouse.root}")
    return PipelineModel.load(f"{warehouse.root}/{model_dir}")
