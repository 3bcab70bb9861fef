"""Predict which new tickets are likely to breach their first-reply SLA."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, floor, lit, when

from desklake.functions.time import timestamp_literal
from desklake.kpis.sla import is_met, with_targets
from desklake.models.registry import save_model
from desklake.operators.fact import ticket_fact, ticket_states
from desklake.operators.versions import first_per_key
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Warehouse

NAME = "breach_risk"

# Features and feature crosses available at ticket creation. The SLA target depends on priority, and the
# wait for the next shift counts against it, so time features are crossed with priority.
_FEATURE_COLUMNS = (
    ("priority",),
    ("channel",),
    ("type",),
    ("group_id",),
    ("priority", "channel"),
    ("weekday",),
    ("hour",),
    ("weekday", "day_part"),
    ("priority", "weekend", "day_part"),
    ("channel", "weekend", "day_part"),
)


def _build_features() -> Column:
    return array(
        *[
            concat_ws("|", lit("+".join(columns)), *columns)
            for columns in _FEATURE_COLUMNS
        ]
    )


def extract_initial_features(feed: DataFrame) -> DataFrame:
    """Extract features (``traits``) from each ticket's first version to avoid target leakage."""
    first_versions = first_per_key(
        ticket_states(feed, carry=["seq"]), ["ticket_id"], ["updated_at", "seq"]
    )
    weekday = F.weekday("created_at")
    hour = F.hour("created_at")
    time_features = {
        "weekday": weekday,
        "hour": hour,
        "weekend": weekday >= 5,
        "day_part": floor(hour / 3),
    }
    return first_versions.withColumns(time_features).select(
        "ticket_id", _build_features().alias("traits")
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on rows with ``traits`` and a non-null ``breached`` label."""
    hashing_tf = HashingTF(inputCol="traits", outputCol="features", numFeatures=2**13)
    classifier = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4)
    return Pipeline(stages=[hashing_tf, classifier]).fit(
        train_df.withColumn("label", col("breached").cast("double"))
    )


def score(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add the predicted breach probability, ``risk``, to rows with ``traits``."""
    return model.transform(tickets).select(
        *tickets.columns, vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``risk`` on labeled tickets. The value is null unless both classes are present."""
    labeled = scored.filter("breached IS NOT NULL").withColumn(
        "label", col("breached").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
    value = when(F.min("label") < F.max("label"), lit(auc))
    return labeled.select(
        lit("area_under_roc").alias("metric"),
        value.alias("value"),
        count("*").alias("tickets"),
    )


def train_and_score(
    warehouse: Warehouse, feed: DataFrame, policy: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on tickets created before ``cutoff`` and publish risk scores for those created at or after it.

    The model is saved with its ROC AUC on the scored tickets. Without training data, every risk defaults to 0.5.
    """
    labels = with_targets(
        ticket_fact(feed).filter("created_at IS NOT NULL"), policy
    ).select(
        "ticket_id",
        (~is_met("reply")).alias("breached"),
        (col("created_at") < timestamp_literal(cutoff)).alias("past"),
    )
    with work_scope(), warehouse.release() as release:
        tickets = materialize(labels.join(extract_initial_features(feed), "ticket_id"))
        train_df = tickets.filter("past AND breached IS NOT NULL")
        inference_df = tickets.filter("NOT past")
        model = None if train_df.isEmpty() else train(train_df)
        scored = (
            score(model, inference_df)
            if model
            else inference_df.withColumn("risk", lit(0.5))
        )
        release.replace(NAME, scored.select("ticket_id", "breached", "risk"))
        if model:
            save_model(release, NAME, model, area_under_roc(release.read(NAME)))
    return release.read(NAME)
