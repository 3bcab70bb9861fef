"""Predict which group should handle a new ticket from its text."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, concat, lit, when

from desklake.functions.text import words
from desklake.functions.time import timestamp_literal
from desklake.models.registry import save_model
from desklake.operators.fact import FREE_TEXT_COLUMNS
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Warehouse

NAME = "group_routing"


def with_terms(tickets: DataFrame) -> DataFrame:
    """Add ``terms``: the words of the full subject and description, deduplicated within each field."""
    return tickets.withColumn(
        "terms", concat(*[array_distinct(words(name)) for name in FREE_TEXT_COLUMNS])
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier on rows with ``terms`` and a non-null ``actual_group_id`` label.

    Complement naive Bayes handles class imbalance, so the largest groups do not dominate the predictions.
    """
    labeled = train_df.withColumn("group", col("actual_group_id").cast("string"))
    label_indexer = StringIndexer(inputCol="group", outputCol="label").fit(labeled)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=2**15),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(labeled))


def predict_group(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_group_id`` to rows with ``terms``."""
    predicted = col("predicted").cast("bigint").alias("predicted_group_id")
    return model.transform(tickets).select(*tickets.columns, predicted)


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of resolved tickets whose predicted group matches the group that resolved them."""
    return predictions.selectExpr(
        "'accuracy' AS metric",
        "avg(int(predicted_group_id = actual_group_id)) AS value",
        "count(actual_group_id) AS tickets",
    )


def train_and_route(
    warehouse: Warehouse, fact: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on resolved tickets created before ``cutoff`` and publish a predicted group for all later tickets.

    The model is saved with its accuracy on those later tickets. Without training data, every prediction is null.
    """
    tickets = with_terms(fact.filter("created_at IS NOT NULL")).select(
        "ticket_id",
        when(col("is_resolved"), col("group_id")).alias("actual_group_id"),
        (col("created_at") < timestamp_literal(cutoff)).alias("past"),
        "terms",
    )
    with work_scope(), warehouse.release() as release:
        tickets = materialize(tickets)
        train_df = tickets.filter("past AND actual_group_id IS NOT NULL")
        inference_df = tickets.filter("NOT past")
        model = None if train_df.isEmpty() else train(train_df)
        predictions = (
            predict_group(model, inference_df)
            if model
            else inference_df.withColumn("predicted_group_id", lit(None).cast("bigint"))
        )
        release.replace(
            NAME,
            predictions.select("ticket_id", "actual_group_id", "predicted_group_id"),
        )
        if model:
            save_model(release, NAME, model, compute_accuracy(release.read(NAME)))
    return release.read(NAME)
