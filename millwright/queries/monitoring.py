"""Queries that monitor data drift and model performance over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.times import week_start
from millwright.operators import drift
from millwright.operators.frames import unpivot_finite_values
from millwright.operators.performance import weekly_trend
from millwright.operators.splitting import TEST, TRAIN, select_split
from millwright.plans import tracking
from millwright.plans.drift import DriftReport, check_drift
from millwright.queries.inputs import load_split_readings
from millwright.schemas import MACHINE_ID, MACHINE_TYPE, READING_TIME, SENSORS
from millwright.sources.files import read_table, table_path
from millwright.workspace import new_folder_path

_DRIFT_TABLES = ("training_samples", "scoring_requests")


def _read_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in table_names]


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-feature and overall drift for features shared by the training data and scoring requests."""
    return check_drift(
        spark,
        *(table_path(folder, name) for name in _DRIFT_TABLES),
        new_folder_path(spark, "drift"),
    )


def top_drifted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by drift score and flag the top five that drifted."""
    return drift.rank_drifted(
        DriftReport.of(*_read_tables(spark, folder, *_DRIFT_TABLES)).summary
    )


def top_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the shares of the most frequent machine tags and types in the training data and scoring requests."""
    shares_df = drift.category_shares(
        *_read_tables(spark, folder, *_DRIFT_TABLES), [MACHINE_ID, MACHINE_TYPE]
    )
    return drift.leading_categories(shares_df)


def weekly_sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each test week against the full training period, per machine type and sensor."""
    readings_df = load_split_readings(spark, folder).withColumn(
        "week_start", week_start(READING_TIME)
    )
    train_counts_df = drift.value_counts(
        unpivot_finite_values(
            select_split(readings_df, TRAIN), [MACHINE_TYPE], SENSORS, "sensor"
        )
    )
    test_counts_df = drift.value_counts(
        unpivot_finite_values(
            select_split(readings_df, TEST),
            [MACHINE_TYPE, "week_start"],
            SENSORS,
            "sensor",
        )
    )
    return drift.drift_by_period(
        train_counts_df, test_counts_df, [MACHINE_TYPE, "sensor"], "week_start"
    )


def _build_performance_history(spark: SparkSession, folder: str) -> DataFrame:
    history = tracking.PerformanceHistory(spark, new_folder_path(spark, "performance"))
    history.start_from(read_table(spark, folder, "performance_history"))
    history.track_predictions(read_table(spark, folder, "prediction_log"))
    return history.read()


def track_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Append daily metrics per model and dataset to the performance history and return the updated history."""
    return _build_performance_history(spark, folder).select(
        "record_id", *tracking.RECORD_KEY, "sample_size", "metrics.*"
    )


def metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's weekly F1 across existing and newly appended records, with its baseline."""
    return weekly_trend(
        _build_performance_history(spark, folder),
        read_table(spark, folder, "metric_baselines"),
    )


def degradation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's weekly metrics with its configured baselines and flag degradation."""
    input_dfs = _read_tables(
        spark, folder, "prediction_log", "forecast_log", "metric_baselines"
    )
    return tracking.alert_on_degradation(*input_dfs, new_folder_path(spark, "alerts"))


def compare_with_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's production metrics with its validation metrics."""
    log_dfs = _read_tables(spark, folder, "prediction_log", "forecast_log")
    baselines = tracking.Baselines(spark, new_folder_path(spark, "baselines"))
    return tracking.compare_with_baseline(
        *log_dfs, baselines, new_folder_path(spark, "comparison")
    ).drop("has_degradation")
