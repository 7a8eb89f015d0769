"""Prediction: score new data with a saved model to get failure probabilities and risk levels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.registry import LATEST, Registry, SavedModel
from millwright.models.scorers import MARGIN
from millwright.operators.frames import existing_columns
from millwright.operators.risk import ALARM_THRESHOLD, RISK_LEVELS, with_risk_levels
from millwright.schemas import (
    MACHINE_ID,
    PREDICTION,
    PROBABILITY,
    READING_ID,
    READING_TIME,
)
from millwright.sources.files import write_csv
from millwright.sources.formats import read_by_extension
from millwright.workspace import store_and_count, materialize

log = logging.getLogger(__name__)

SCORED_AT = "prediction_timestamp"

# Identifier columns that link a prediction to its input row.
IDENTITY_COLUMNS = (
    "request_id",
    "request_time",
    "sample_id",
    "sample_time",
    READING_ID,
    READING_TIME,
    MACHINE_ID,
)


def score(
    df: DataFrame, saved_model: SavedModel, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Return each row's identifiers and prediction. Feature mismatches are logged, and missing features default to 0."""
    missing_features, extra_cols = saved_model.model.mismatch(df)
    if missing_features:
        log.warning(
            "Model %d expects features that the input lacks: %s",
            saved_model.model_id,
            missing_features,
        )
    if extra_cols:
        log.info("Model %d ignores the columns %s", saved_model.model_id, extra_cols)
    scored = saved_model.model.predict(df, threshold).withColumn(
        "model_id", F.lit(saved_model.model_id).cast("bigint")
    )
    return scored.select(
        existing_columns(
            scored, [*IDENTITY_COLUMNS, "model_id", MARGIN, PROBABILITY, PREDICTION]
        )
    )


def predict_risk(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    models_folder: str,
    *,
    model: int | str = LATEST,
    family: str | None = None,
    threshold: float = ALARM_THRESHOLD,
    levels: int = RISK_LEVELS,
    schema: str | None = None,
) -> DataFrame:
    """Score a Parquet, CSV or JSON file and write the predictions as CSV. Nothing is written for empty input.

    ``model`` is a model ID, ``"latest"``, or the metric used to select the best model in ``family``.
    """
    saved_model = Registry(spark, models_folder).find(model, family)
    scored, row_count = store_and_count(
        materialize,
        score(
            read_by_extension(spark, input_path, schema), saved_model, threshold
        ).drop(MARGIN),
    )
    predictions = with_risk_levels(scored, levels=levels)
    if row_count:
        write_csv(predictions.withColumn(SCORED_AT, F.localtimestamp()), output_path)
    else:
        log.warning("%s holds no rows; nothing was written", input_path)
    return predictions
