"""Backtesting: compare a model retrained every period with a frozen baseline model.

Each period's model is trained only on rows whose outcome was known at the start of that period. Rows are stored once,
grouped by the first period that can train on them, so all fits share their passes over a single copy of the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import DAY, MICROSECOND, from_micros, span, to_micros
from millwright.functions.values import column
from millwright.models.examples import GROUP, Examples
from millwright.models.families import MODEL_FAMILIES, Settings
from millwright.models.scorers import score_by_group
from millwright.operators.frames import require_columns, combine_by_key, create_small_df
from millwright.operators.oversampling import class_counts
from millwright.operators.risk import with_alarm
from millwright.operators.splitting import SEED
from millwright.operators.training_data import (
    TARGET,
    aligned_features,
    feature_names,
    to_binary_label,
)
from millwright.plans.train import holdout_metrics, with_row_id
from millwright.schemas import LABEL, PROBABILITY
from millwright.session import run_concurrently
from millwright.sources.files import table_path, write_parquet
from millwright.workspace import scratch

PREDICTIONS = "backtest_predictions"
REPORT = "backtest_report"

_METRICS = ("auc", "pr_auc", "accuracy", "precision", "recall", "f1")
_RETRAINED, _FROZEN = range(2)

# Periods are counted from the first Monday of 1970.
_ORIGIN_MICROS = 4 * DAY // MICROSECOND


@dataclass(frozen=True)
class Retraining:
    """Model settings, retraining interval, and the delay before a sample's outcome is known."""

    family: str = "logistic_regression"
    settings: Settings = field(default_factory=dict)
    period: timedelta = 7 * DAY
    outcome_delay: timedelta = DAY
    target: str = TARGET
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.period <= timedelta(0) or self.outcome_delay < timedelta(0):
            raise ValueError(
                "The period must be positive, and the delay must not be negative"
            )

    def period_no(self, micros: Column) -> Column:
        period_micros = F.lit(self.period // MICROSECOND)
        elapsed_micros = micros - _ORIGIN_MICROS
        return F.call_function(
            "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
        )

    def start_of(self, period_no: Column) -> Column:
        return from_micros(_ORIGIN_MICROS) + span(self.period) * period_no


@dataclass(frozen=True)
class BacktestResult:
    # One row per sample: period start, label, and both models' probabilities.
    predictions: DataFrame
    # One row per period: train and test row counts, and both models' metrics.
    report: DataFrame


@scratch()
def backtest(
    samples: DataFrame,
    folder: str,
    plan: Retraining = Retraining(),
    time: str = "sample_time",
) -> BacktestResult:
    """Score each period with its retrained model and the frozen first model, and write the predictions and report.

    Samples with a null timestamp are excluded. A period is skipped unless its training data contains both classes.
    """
    require_columns(samples, [time], "the samples to backtest")
    spark, (samples, row_id) = samples.sparkSession, with_row_id(
        samples.filter(column(time).isNotNull())
    )
    features = feature_names(samples, plan.target, exclude=[row_id])
    examples_df = samples.select(
        column(row_id).alias("id"),
        to_binary_label(plan.target),
        F.array(*aligned_features(samples, features)).alias("vector"),
        plan.period_no(to_micros(time)).alias("period"),
        (plan.period_no(to_micros(time) + plan.outcome_delay // MICROSECOND) + 1).alias(
            GROUP
        ),
    )
    dataset = Examples(examples_df, features, class_counts(examples_df)).stored()
    groups = sorted({group for group, _ in dataset.group_sizes})
    periods = sorted(
        period for (period,) in dataset.rows.select("period").distinct().collect()
    )
    train_sets = {
        period: dataset.among(group for group in groups if group <= period)
        for period in periods
    }
    train_sets = {
        period: examples
        for period, examples in train_sets.items()
        if all(examples.counts.values())
    }

    scored = create_small_df(
        spark,
        [],
        f"id bigint, {LABEL} int, period bigint, model_no int, {PROBABILITY} double",
    )
    if train_sets:
        with MODEL_FAMILIES[plan.family].fitter(dataset, plan.seed) as fit:
            models = fit(
                [(examples, plan.settings) for examples in train_sets.values()]
            )
        scored = score_by_group(
            dataset.rows,
            "period",
            {period: [model, models[0]] for period, model in zip(train_sets, models)},
        )
    period_start = plan.start_of(F.col("period")).alias("period_start")

    def get_model_value(model_no: int, name: str) -> Column:
        return F.max(F.when(F.col("model_no") == model_no, F.col(name)))

    def write_predictions() -> DataFrame:
        probabilities = get_model_value(_RETRAINED, PROBABILITY), get_model_value(
            _FROZEN, PROBABILITY
        )
        pivoted = scored.groupBy("id", period_start, LABEL).agg(*probabilities)
        predictions = pivoted.toDF(
            row_id, "period_start", LABEL, PROBABILITY, "frozen_probability"
        )
        return write_parquet(predictions, table_path(folder, PREDICTIONS))

    def write_report() -> DataFrame:
        metrics = holdout_metrics(with_alarm(scored), ["period", "model_no"])
        period_metrics = metrics.groupBy("period").agg(
            F.max(F.expr("tn + fp + fn + tp")).alias("test_rows"),
            F.max(F.expr("fn + tp")).alias("test_positives"),
            *(get_model_value(_RETRAINED, name).alias(name) for name in _METRICS),
            *(
                get_model_value(_FROZEN, name).alias(f"frozen_{name}")
                for name in _METRICS
            ),
        )
        train_counts = [
            (period, examples.size, examples.counts[1])
            for period, examples in train_sets.items()
        ]
        train_counts = create_small_df(
            spark,
            train_counts,
            "period bigint, train_rows bigint, train_positives bigint",
        )
        report = (
            combine_by_key(["period"], train_counts, period_metrics)
            .select(period_start, "*")
            .drop("period")
        )
        return write_parquet(report, table_path(folder, REPORT))

    return BacktestResult(*run_concurrently(spark, [write_predictions, write_report]))
