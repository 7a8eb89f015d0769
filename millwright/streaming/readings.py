"""Streaming jobs for sensor readings: ingestion, anomaly alerts and failure labels."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.parsing import machine_number
from millwright.functions.times import DAY
from millwright.operators import incremental
from millwright.operators.cleaning import keyed, normalize_missing
from millwright.operators.failures import (
    LABEL_COLUMNS,
    NEXT_LOG_NO,
    FailureLabels,
    fails_within,
    failure_timeline,
)
from millwright.operators.frames import union_by_name
from millwright.operators.series import ChunkedSeries
from millwright.operators.training_data import TARGET
from millwright.operators.windows import ANOMALY_WINDOW, trailing_zscores
from millwright.plans.refresh import Arrivals
from millwright.schemas import (
    FAILURE_TIME,
    FAILURE_TYPE,
    LOG_NO,
    MACHINE_ID,
    READING_ID,
    READING_KEYS,
    READING_TIME,
    SENSORS,
    SERIES_ORDER,
    TABLE_SCHEMAS,
)
from millwright.session import run_concurrently
from millwright.sources.batches import BatchTable
from millwright.streaming.runner import StreamingJob
from millwright.workspace import checkpoint

_READING_KEYS_SCHEMA = (
    "reading_id bigint, equipment_id bigint, reading_time timestamp_ntz"
)


class ReadingIngestion(StreamingJob):
    """Parse keys, clean and deduplicate raw readings. Rows without a machine ID or timestamp are quarantined."""

    @property
    def readings(self) -> BatchTable:
        sensors_ddl = ", ".join(f"{name} double" for name in SENSORS)
        schema = f"equipment_id bigint, reading_time timestamp_ntz, equipment_type string, {sensors_ddl}"
        return self.table("readings", schema, time=READING_TIME)

    @property
    def quarantine(self) -> BatchTable:
        return self.table(
            "quarantine", f"{TABLE_SCHEMAS['sensor_readings']}, reason string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_valid_readings() -> None:
            valid_df = normalize_missing(keyed(batch_df, READING_TIME), SENSORS).drop(
                READING_ID
            )
            self.readings.write_unseen(batch_id, valid_df, valid_df.columns)

        reason = F.when(machine_number(MACHINE_ID).isNull(), "no_machine").when(
            F.isnull(READING_TIME), "no_time"
        )
        invalid_df = batch_df.withColumn("reason", reason).dropna(subset="reason")
        run_concurrently(
            self.spark,
            [
                write_valid_readings,
                partial(self.quarantine.write, batch_id, invalid_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.readings.read()


@dataclass(frozen=True)
class AnomalyAlerts(StreamingJob):
    """Alert when a sensor's per-machine rolling z-score exceeds the threshold. Late readings update earlier alerts."""

    window: int = ANOMALY_WINDOW
    threshold: float = 3.0

    @property
    def alerts(self) -> BatchTable:
        schema = (
            f"{_READING_KEYS_SCHEMA}, sensor string, sensor_value double, zscore double"
        )
        return self.table(
            "alerts", schema, key=[READING_ID, "sensor"], time=READING_TIME
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = Arrivals(self.spark, f"{self.folder}/arrivals", margin=self.window)
        daily_counts = arrivals.add(
            batch_id,
            normalize_missing(keyed(batch_df, READING_TIME), SENSORS).select(
                *READING_KEYS, *SENSORS
            ),
        )
        machine_days = incremental.MachineDays.of(
            incremental.with_context(daily_counts, self.window - 1)
        )

        readings_df = arrivals.readings(machine_days)
        series = ChunkedSeries.of(
            readings_df,
            [MACHINE_ID],
            SERIES_ORDER,
            history=self.window - 1,
            row_count=machine_days.readings,
        )
        sensor_structs = (
            F.expr(
                f"struct('{name}' AS sensor, {name} AS sensor_value, {name}_zscore AS zscore)"
            )
            for name in SENSORS
        )
        scored_df = trailing_zscores(series, SENSORS, self.window).filter("stale")
        scored_df = scored_df.select(*READING_KEYS, F.inline(F.array(*sensor_structs)))
        alerts_df = checkpoint(scored_df.filter(F.col("zscore") > self.threshold))
        key_cols = (*self.alerts.key, READING_TIME)
        previous_keys_df = (
            machine_days.select(
                self.alerts.log(batch_id, machine_days.days), READING_TIME
            )
            .filter("stale")
            .select(*key_cols)
        )
        self.alerts.write(
            batch_id,
            alerts_df,
            removed=previous_keys_df.subtract(alerts_df.select(*key_cols)),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


@dataclass(frozen=True)
class FailureLabelling(StreamingJob):
    """Label readings with their next failure, regardless of arrival order.

    Use :meth:`interleave` to union the reading and failure streams into the job's input.
    """

    labels: FailureLabels = FailureLabels()

    @staticmethod
    def interleave(readings_df: DataFrame, failures_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                readings_df.select(*READING_KEYS),
                failures_df.select(LOG_NO, MACHINE_ID, FAILURE_TIME, FAILURE_TYPE),
            ]
        )

    @property
    def labelled(self) -> BatchTable:
        schema = f"""{_READING_KEYS_SCHEMA}, failure_soon int, log_no bigint, time_to_failure double,
            next_failure_type string, failure_within_24h int"""
        return self.table("labels", schema, key=[READING_ID], time=READING_TIME)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = Arrivals(
            self.spark,
            f"{self.folder}/arrivals",
            margin=math.ceil(self.labels.horizon / DAY),
        )
        readings_df = keyed(batch_df, READING_TIME).select(*READING_KEYS)
        failures_df = keyed(batch_df, FAILURE_TIME).select(
            LOG_NO, MACHINE_ID, FAILURE_TIME, FAILURE_TYPE
        )
        daily_counts = arrivals.add(batch_id, readings_df, failures_df)
        needs_relabelling = incremental.precedes_new_failure(self.labels.horizon)
        machine_days = incremental.MachineDays.of(
            incremental.with_context(daily_counts, 0, needs_relabelling)
        )

        series = failure_timeline(
            arrivals.readings(machine_days),
            arrivals.failures(daily_counts),
            self.labels,
        )
        labelled_df = series.to_frame().select(
            *READING_KEYS, *LABEL_COLUMNS, F.col(NEXT_LOG_NO).alias(LOG_NO)
        )
        self.labelled.write(batch_id, labelled_df.withColumn(TARGET, fails_within()))

    def result(self) -> DataFrame:
        return self.labelled.read()
