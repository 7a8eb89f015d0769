"""Fleet-level queries for maintenance planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.models.registry import LATEST
from millwright.operators.cleaning import keyed
from millwright.operators.failures import summarize_prior_predictions
from millwright.operators.metrics import deduplicate_by_id
from millwright.operators.risk import with_risk_levels
from millwright.plans import fleet
from millwright.queries.inputs import load_cleaned_failures, load_cleaned_tables
from millwright.queries.scoring import scored_requests
from millwright.schemas import MACHINE_ID
from millwright.session import run_concurrently
from millwright.sources.files import read_table


def pre_failure_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each machine's readings in the 24 hours before a failure with its other readings."""
    return fleet.compare_pre_failure_readings(*load_cleaned_tables(spark, folder))


def failure_warning_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether production models predicted each failure in the preceding 24 hours, and the lead time."""
    log_df = read_table(spark, folder, "prediction_log").filter(
        "dataset_name = 'production'"
    )
    predictions_df = deduplicate_by_id(
        keyed(log_df, "predicted_at"),
        "prediction_id",
        MACHINE_ID,
        "predicted_at",
        "y_pred",
    )
    return summarize_prior_predictions(
        load_cleaned_failures(spark, folder), predictions_df
    )


def fleet_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank machines by expected repair cost, based on their latest failure probability."""
    tasks = [
        lambda: with_risk_levels(
            scored_requests(spark, folder, LATEST, "logistic_regression")
        ),
        lambda: load_cleaned_failures(spark, folder),
    ]
    return fleet.rank_by_expected_cost(*run_concurrently(spark, tasks))
