"""Predict event severity from problems, product codes and narrative text, for reports without a usable label."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    split,
    transform,
    trim,
)

from devigil.functions.dates import literal
from devigil.functions.lists import chained
from devigil.functions.logic import is_false_or_null
from devigil.functions.patterns import literal_at_index
from devigil.models.reports import DEATH, INJURY, MALFUNCTION, REPORT_KEY, current
from devigil.storage.scratch import materialize

LABELS = (DEATH, INJURY, MALFUNCTION)

# Feature hashing keeps the model size fixed as the vocabulary grows.
_N_FEATURES = 2**16
# Smoothing applies to every hash bucket, including empty ones. The default of 1 would outweigh a rare label's counts.
_SMOOTHING = 0.01


def add_feature_tokens(reports_df: DataFrame) -> DataFrame:
    """Add a `clues` column of tokens: narrative words, plus problems and product codes prefixed with their type."""
    words = split(lower("event_text"), r"\P{L}+")
    problem_tokens = [
        _prefix_tokens("patient", chained(col("patient_problems"))),
        _prefix_tokens("product", col("product_problems")),
    ]
    tokens = chained(
        array(words, *problem_tokens, _prefix_tokens("code", col("product_codes")))
    )
    return reports_df.withColumn("clues", tokens)


def train_classifier(training_df: DataFrame) -> PipelineModel:
    """Fit a single-pass naive Bayes classifier on `clues`. The target, `event_type`, must be one of LABELS."""
    label = array_position(lit(list(LABELS)), col("event_type")) - 1
    # Add one row with no tokens per label so the model has all three classes, even if one is missing from the data.
    placeholder_df = training_df.sparkSession.range(
        0, len(LABELS), numPartitions=1
    ).selectExpr("array() AS clues", "id AS label")
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    pipeline = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=_SMOOTHING)])
    return pipeline.fit(
        training_df.select("clues", label.alias("label")).union(placeholder_df)
    )


def predict_event_type(model: PipelineModel, reports_df: DataFrame) -> DataFrame:
    """Add the most likely label as `predicted_type` and its probability as `confidence`."""
    return model.transform(reports_df).select(
        *reports_df.columns,
        literal_at_index(LABELS, col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def triage_reports(raw_df: DataFrame, trained_before: datetime) -> DataFrame:
    """Train on labeled reports loaded before `trained_before` and predict the type of all other current reports."""
    reports_df = materialize(
        current(
            raw_df,
            "event_type",
            "event_text",
            "product_problems",
            col("patient.patient_problems"),
            col("device.device_report_product_code").alias("product_codes"),
        )
    )
    is_training_row = col("event_type").isin(*LABELS) & (
        col("loaded_at") < literal(trained_before)
    )
    model = train_classifier(add_feature_tokens(reports_df.where(is_training_row)))
    return predict_event_type(
        model, add_feature_tokens(reports_df.where(is_false_or_null(is_training_row)))
    ).select(
        col(REPORT_KEY).alias("event_key"),
        col("event_type").alias("reported_type"),
        "predicted_type",
        "confidence",
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(
        tokens, lambda token: concat_ws(":", lit(prefix), lower(trim(token)))
    )
