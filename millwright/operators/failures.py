"""As-of and range joins between a machine's failures and its readings or predictions.

Spark would run these joins as a per-machine cross product of readings and failures. Instead, both sides are
unioned into one timeline per machine and evaluated with running aggregates, so the cost is a sort. Marker
rows have no row ID, so they sort before data rows with the same timestamp; adding one microsecond sorts
them after those rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed_time,
    span,
    to_micros,
)
from millwright.functions.values import coalesce_zero
from millwright.operators.series import (
    RunningAggregate,
    ChunkedSeries,
    running_max,
    running_min,
    running_sum,
)
from millwright.schemas import (
    FAILURE_TIME,
    FAILURE_TYPE,
    LOG_NO,
    MACHINE_ID,
    READING_TIME,
    SERIES_ORDER,
)
from millwright.workspace import materialize

HORIZON = timedelta(hours=24)
LOOKBACK = timedelta(days=30)
LABEL_COLUMNS = ("failure_soon", "time_to_failure", "next_failure_type")
NEXT_LOG_NO = "next_failure_log_no"


@dataclass(frozen=True)
class FailureLabels:
    """Label a reading at time t with a failure in [t, t + horizon].

    If several match, ``nearest`` picks the earliest (lowest log number on ties), ``last_logged`` the last in the log.
    """

    choice: Literal["nearest", "last_logged"] = "nearest"
    horizon: timedelta = HORIZON

    def markers(self) -> dict[str, tuple[Column, Column]]:
        failed_at = F.col(FAILURE_TIME)
        if self.choice == "nearest":
            return {
                "_ahead": (
                    failed_at + span(MICROSECOND),
                    F.struct(failed_at, F.col("first_logged").alias("failure")),
                )
            }
        # With tumbling windows one horizon long, any horizon is a suffix of one window plus a prefix of the
        # next. The last logged failure in each part is a running min or max that resets at window boundaries.
        failure = F.col("last_logged")
        entry_time = failed_at - span(self.horizon)
        exit_payload = F.struct(
            self._period(failed_at), -failure[LOG_NO], failure.alias("failure")
        )
        entry_payload = F.struct(self._period(entry_time), failure.alias("failure"))
        return {
            "_ahead": (failed_at + span(MICROSECOND), exit_payload),
            "_entered": (entry_time, entry_payload),
        }

    def running(self) -> dict[str, RunningAggregate]:
        running_aggs = {"_next_ahead": running_min("_ahead", "future")}
        return (
            running_aggs
            if self.choice == "nearest"
            else running_aggs | {"_last_entered": running_max("_entered")}
        )

    def columns(self) -> dict[str, Column]:
        reading_time = F.col(READING_TIME)
        candidates = [F.col(name)["failure"] for name in self.running()]
        in_horizon = [
            F.when(
                candidate[FAILURE_TIME].between(
                    reading_time, reading_time + span(self.horizon)
                ),
                candidate,
            )
            for candidate in candidates
        ]
        failure = F.greatest(*in_horizon) if len(in_horizon) > 1 else in_horizon[0]
        return {
            "failure_soon": failure.isNotNull().cast("int"),
            "time_to_failure": elapsed_time(reading_time, failure[FAILURE_TIME], HOUR),
            "next_failure_type": failure[FAILURE_TYPE],
            NEXT_LOG_NO: failure[LOG_NO],
        }

    def _period(self, timestamp: Column) -> Column:
        micros = to_micros(timestamp)
        return micros - F.pmod(micros, F.lit(max(1, self.horizon // MICROSECOND)))


@dataclass(frozen=True)
class FailureHistory:
    """Compute days since the last failure and the number of failures in the lookback window.

    The window is (t - lookback, t] if ``includes_now`` is set, and [t - lookback, t) otherwise.
    """

    includes_now: bool = False
    lookback: timedelta = LOOKBACK

    def markers(self) -> dict[str, tuple[Column, Column]]:
        start = F.col(FAILURE_TIME) + span(
            timedelta(0) if self.includes_now else MICROSECOND
        )
        return {
            "_happened": (start, F.struct(FAILURE_TIME, "failures")),
            "_expired": (start + span(self.lookback), F.col("failures")),
        }

    def running(self) -> dict[str, RunningAggregate]:
        failure_event = F.col("_happened")
        return {
            "_last_failure": running_max(failure_event[FAILURE_TIME]),
            "_recent_failures": running_sum(
                F.coalesce(failure_event["failures"], -F.col("_expired"))
            ),
        }

    def columns(self) -> dict[str, Column]:
        return {
            "days_since_last_failure": elapsed_time("_last_failure", READING_TIME, DAY),
            f"failures_count_last_{self.lookback.days}days": coalesce_zero(
                "_recent_failures"
            ),
        }


def failure_timeline(
    readings: DataFrame,
    failures: DataFrame,
    *rules: FailureLabels | FailureHistory,
    history: int = 0,
) -> ChunkedSeries:
    """Add each rule's columns to the readings, returning a series that supports row windows without another shuffle.

    Both tables must be keyed by machine and have no null timestamps.
    """
    log_entry = F.struct(LOG_NO, FAILURE_TIME, FAILURE_TYPE)
    per_timestamp_df = failures.groupBy(MACHINE_ID, FAILURE_TIME).agg(
        F.count("*").alias("failures"),
        F.min(log_entry).alias("first_logged"),
        F.max(log_entry).alias("last_logged"),
    )
    marker_specs = {
        name: spec for rule in rules for name, spec in rule.markers().items()
    }
    marker_times = F.posexplode(
        F.array(*(timestamp for timestamp, _ in marker_specs.values()))
    ).alias("_mark", READING_TIME)
    payloads = (
        F.when(F.col("_mark") == i, payload).alias(name)
        for i, (name, (_, payload)) in enumerate(marker_specs.items())
    )
    markers_df = per_timestamp_df.select("*", marker_times).select(
        MACHINE_ID, READING_TIME, *payloads
    )

    running_aggs = {name: agg for rule in rules for name, agg in rule.running().items()}
    estimated_rows = readings.select().union(failures.select()).count()
    return (
        ChunkedSeries.of(
            readings,
            [MACHINE_ID],
            SERIES_ORDER,
            history=history,
            markers=markers_df,
            row_count=estimated_rows,
        )
        .accumulate(**running_aggs)
        .without_markers()
        .with_columns(
            {name: expr for rule in rules for name, expr in rule.columns().items()}
        )
        .drop(*marker_specs, *running_aggs)
    )


def fails_within(horizon: timedelta = HORIZON) -> Column:
    """Return 1 if the time to failure is in (0, horizon], else 0. Zero is excluded because it is too late to warn."""
    hours = F.col("time_to_failure")
    return F.when((hours > 0) & (hours <= horizon / HOUR), 1).otherwise(0)


def summarize_prior_predictions(
    failures: DataFrame, predictions: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """For each failure at time f, summarize the machine's predictions in [f - horizon, f).

    Counts are the difference between the running totals at the end and start of the window.
    """
    predicted_at = F.col("predicted_at")
    failed_at = F.col(FAILURE_TIME)
    per_timestamp_df = predictions.groupBy(MACHINE_ID, predicted_at).agg(
        F.count("*").alias("predictions"),
        F.count_if(F.col("y_pred") > 0).alias("warnings"),
    )
    markers_df = materialize(
        per_timestamp_df.withColumn("time", predicted_at + span(MICROSECOND))
    )
    window_bounds = F.explode(
        F.create_map(F.lit(-1), failed_at - span(horizon), F.lit(1), failed_at)
    ).alias("sign", "time")
    bounds_df = failures.select(LOG_NO, MACHINE_ID, FAILURE_TIME, window_bounds)
    running_totals = ChunkedSeries.of(
        bounds_df, [MACHINE_ID], ["time", LOG_NO, "sign"], markers=markers_df
    ).accumulate(
        predicted=running_sum("predictions"),
        warned=running_sum("warnings"),
        next_warning=running_min(F.when(F.col("warnings") > 0, predicted_at), "future"),
    )
    sign = F.col("sign")
    next_warning = F.col("next_warning")
    per_failure = running_totals.to_frame().groupBy(LOG_NO, MACHINE_ID, FAILURE_TIME)
    return per_failure.agg(
        F.sum(sign * coalesce_zero("predicted")).alias("prediction_count"),
        F.sum(sign * coalesce_zero("warned")).alias("warning_count"),
        F.min(F.when(next_warning < failed_at, next_warning)).alias("first_warning_at"),
    ).withColumns(
        {
            "lead_hours": elapsed_time("first_warning_at", failed_at, HOUR),
            "warned": F.col("warning_count") > 0,
        }
    )
