"""Streaming jobs for deployed models: request scoring, drift monitoring and performance monitoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import to_date
from millwright.models.registry import SavedModel
from millwright.operators import drift
from millwright.operators.frames import unpivot_finite_values, union_by_name
from millwright.operators.metrics import (
    BINARY_CELLS,
    binary_counts,
    confusion_cells,
    positive_class_scores,
)
from millwright.operators.risk import ALARM_THRESHOLD
from millwright.plans.predict import SCORED_AT, score
from millwright.sources.batches import BatchTable
from millwright.streaming.runner import StreamingJob

MONITORED_FEATURES = (
    "temperature",
    "vibration",
    "amperage",
    "shaft_speed",
    "run_hours",
)

PREDICTION_SCHEMA = f"""
    request_id bigint, request_time timestamp_ntz, equipment_id string, model_id bigint,
    failure_probability double, predicted_failure int, {SCORED_AT} timestamp_ntz"""


@dataclass(frozen=True)
class RequestScoring(StreamingJob):
    """Score each request exactly once. Risk levels are omitted because they would depend on the micro-batch."""

    saved: SavedModel
    threshold: float = ALARM_THRESHOLD

    def __post_init__(self) -> None:
        if not self.saved.model.has_probabilities:
            raise ValueError(
                f"Model {self.saved.model_id} only ranks rows within a batch and cannot score a stream"
            )

    @property
    def predictions(self) -> BatchTable:
        return self.table("predictions", PREDICTION_SCHEMA, time="request_time")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score(batch_df, self.saved, self.threshold).withColumn(
            SCORED_AT, F.localtimestamp()
        )
        self.predictions.write_unseen(batch_id, scored_df, ["request_id"])

    def result(self) -> DataFrame:
        return self.predictions.read()


@dataclass(frozen=True)
class DriftMonitor(StreamingJob):
    """Maintain exact drift test results per feature and request day, using the training data as the baseline.

    The training data is read only once, when the job first persists its distribution.
    """

    training: DataFrame
    features: Sequence[str] = MONITORED_FEATURES
    significance: float = drift.SIGNIFICANCE

    def _training_distribution(self) -> DataFrame:
        baseline_table = self.table("training_distribution", None)
        if not baseline_table.batches():
            counts_df = drift.value_counts(
                unpivot_finite_values(self.training, [], self.features)
            )
            baseline_table.write(0, drift.distribution_blocks(counts_df))
        return baseline_table.read()

    @property
    def _requests(self) -> BatchTable:
        features_ddl = ", ".join(f"{name} double" for name in self.features)
        return self.table(
            "requests",
            f"request_id bigint, request_time timestamp_ntz, {features_ddl}",
            time="request_time",
        )

    @property
    def verdicts(self) -> BatchTable:
        schema = "request_day date, feature string, new_count bigint, statistic double, p_value double, drifted boolean"
        return self.table("verdicts", schema, key=["request_day", "feature"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        feature_cols = (F.col(name).cast("double") for name in self.features)
        valid_df = batch_df.dropna(subset="request_time").select(
            "request_id", "request_time", *feature_cols
        )
        self._requests.write_unseen(batch_id, valid_df, ["request_id"])

        affected_days = self._requests.days_written(batch_id)
        if not affected_days:
            return
        requests_df = self._requests.read(days=affected_days).withColumn(
            "request_day", to_date("request_time")
        )
        counts_df = drift.value_counts(
            unpivot_finite_values(requests_df, ["request_day"], self.features)
        )
        drift_df = drift.drift_from_blocks(
            self._training_distribution(), counts_df, "request_day", self.significance
        )
        self.verdicts.write(batch_id, drift_df.drop("old_count"))

    def result(self) -> DataFrame:
        return self.verdicts.read()


class PerformanceMonitor(StreamingJob):
    """Update confusion matrix counts, precision, recall and F1 per model and day as outcomes are confirmed."""

    @property
    def _outcomes(self) -> BatchTable:
        schema = "prediction_id bigint, model_id bigint, predicted_at timestamp_ntz, y_true int, y_pred int"
        return self.table("outcomes", schema, time="predicted_at")

    @property
    def metrics(self) -> BatchTable:
        schema = """model_id bigint, prediction_day date, tp bigint, fp bigint, fn bigint, tn bigint,
            positive_precision double, positive_recall double, positive_f1 double"""
        return self.table(
            "metrics", schema, key=["model_id", "prediction_day"], time="prediction_day"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        confirmed_df = batch_df.select(
            "prediction_id", "model_id", "predicted_at", "y_true", "y_pred"
        ).dropna()
        self._outcomes.write_unseen(batch_id, confirmed_df, ["prediction_id"])

        keys = list(self.metrics.key)
        new_outcomes_df = self._outcomes.batch(batch_id).withColumn(
            "prediction_day", to_date("predicted_at")
        )
        new_counts_df = binary_counts(
            confusion_cells(new_outcomes_df, keys), keys
        ).withColumn("changed", F.lit(True))
        combined_df = union_by_name(
            [
                new_counts_df,
                self.metrics.read(batch_id, self._outcomes.days_written(batch_id)),
            ]
        )
        sum_exprs = (F.sum(cell).alias(cell) for cell in BINARY_CELLS)
        totals_df = combined_df.groupBy(keys).agg(
            *sum_exprs, F.max("changed").alias("changed")
        )
        self.metrics.write(
            batch_id,
            totals_df.filter("changed")
            .drop("changed")
            .withColumns(positive_class_scores()),
        )

    def result(self) -> DataFrame:
        return self.metrics.read()
