"""Cleaning: prepare the extracted readings and failures for feature engineering.

Medians and outlier bounds are computed over the full history, across all machines.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.operators import cleaning
from millwright.operators.frames import (
    prepare_lookup_table,
    existing_columns,
    create_small_df,
    union_by_name,
)
from millwright.operators.outliers import (
    OutlierBounds,
    forward_fill_outliers,
    bounds_from_quartiles,
    outlier_conditions,
    nullify_outliers,
)
from millwright.operators.profiling import automatic_bins, histograms
from millwright.operators.quantiles import medians, quantiles
from millwright.plans import extract
from millwright.schemas import (
    FAILURE_TIME,
    FAILURE_TYPE,
    LOG_NO,
    MACHINE_ID,
    READING_ID,
    READING_KEYS,
    READING_TIME,
    REPAIR_COLUMNS,
    SENSORS,
    SERIES_ORDER,
)
from millwright.session import run_concurrently
from millwright.sources.files import (
    table_path,
    write_csv,
    write_csv_report,
    write_parquet,
)
from millwright.workspace import checkpoint, materialize, store_and_observe, scratch

log = logging.getLogger(__name__)

READINGS = "clean_readings"
FAILURES = "clean_failures"
STATISTICS = "cleaning_statistics"
REPORT = "cleaning_report.csv"
OUTLIER_REPORT = "outlier_report.csv"
DISTRIBUTIONS = "sensor_distributions"


@dataclass(frozen=True)
class CleaningStatistics:
    """Fitted fill values and outlier bounds per sensor, used to clean later data consistently."""

    fills: Mapping[str, float | None]
    fences: OutlierBounds
    fallbacks: Mapping[str, float | None]

    def repair(self, readings: DataFrame) -> DataFrame:
        """Impute nulls and replace outliers in keyed readings with normalized missing values. Clean rows are unchanged."""
        forward_filled = forward_fill_outliers(
            cleaning.fill_nulls(readings, self.fills),
            self.fences,
            [MACHINE_ID],
            SERIES_ORDER,
        )
        return cleaning.fill_nulls(forward_filled, self.fallbacks)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, fill, *self.fences[name], self.fallbacks[name])
            for name, fill in self.fills.items()
        ]
        return create_small_df(
            spark,
            rows,
            "sensor string, fill double, low double, high double, fallback double",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> CleaningStatistics:
        rows = df.collect()
        return cls(
            {row.sensor: row.fill for row in rows},
            {row.sensor: (row.low, row.high) for row in rows},
            {row.sensor: row.fallback for row in rows},
        )


class _OutlierRepair(NamedTuple):
    """Deduplicated readings with outliers forward-filled and their original values kept in separate columns."""

    carried_over: DataFrame
    quartiles: Mapping[str, list[float] | None]


def _outlier_column_name(sensor: str) -> str:
    return f"_outlier_{sensor}"


class ReadingCleaner:
    """Cleaning pipeline for sensor readings. Each stage is computed lazily, at most once.

    Sensors missing from the input are skipped.
    """

    def __init__(self, raw: DataFrame) -> None:
        self.raw = raw
        self.sensors = existing_columns(raw, SENSORS)
        self.keyed = cleaning.normalize_missing(
            cleaning.keyed(raw, READING_TIME), self.sensors
        )

    @cached_property
    def fills(self) -> Mapping[str, float | None]:
        return medians(self.keyed, self.sensors)

    @cached_property
    def complete(self) -> DataFrame:
        return cleaning.fill_nulls(self.keyed, self.fills).dropna(subset=self.sensors)

    @cached_property
    def _repair(self) -> _OutlierRepair:
        """Deduplicate and replace outliers with one shared shuffle, computing the outlier bounds in between.

        Unlike a stored table, the cache preserves partitioning. It is also recomputed if an executor is lost.
        """
        series = cleaning.deduplicate_series(
            self.complete, READING_TIME, READING_ID, self.raw.count()
        )
        deduplicated = series.frame.persist()
        try:
            quartiles = quantiles(deduplicated, self.sensors, [0.25, 0.75])
            bounds = bounds_from_quartiles(quartiles)
            outlier_cols = {
                _outlier_column_name(name): F.when(is_outlier, column(name))
                for name, is_outlier in outlier_conditions(bounds).items()
            }
            masked_series = series.with_rows(
                nullify_outliers(deduplicated.withColumns(outlier_cols), bounds)
            )
            return _OutlierRepair(
                materialize(masked_series.forward_fill(self.sensors).to_frame()),
                quartiles,
            )
        finally:
            deduplicated.unpersist()

    @property
    def fences(self) -> OutlierBounds:
        return bounds_from_quartiles(self._repair.quartiles)

    def distributions(self) -> DataFrame:
        """Return a histogram of each sensor's values before outlier replacement."""
        iqrs = {
            name: quartiles[1] - quartiles[0] if quartiles else 0.0
            for name, quartiles in self._repair.quartiles.items()
        }
        with_outliers = self.carried_over.withColumns(
            {
                name: F.coalesce(_outlier_column_name(name), name)
                for name in self.sensors
            }
        )
        return histograms(with_outliers, [], self.sensors, automatic_bins(iqrs))

    @property
    def carried_over(self) -> DataFrame:
        return self._repair.carried_over

    @cached_property
    def fallbacks(self) -> Mapping[str, float | None]:
        """Fallback medians for leading outliers in a machine's series, which have no prior value to forward-fill from."""
        return medians(self.carried_over, self.sensors)

    @property
    def table(self) -> DataFrame:
        non_key_cols = [
            column(name) for name in self.raw.columns if name not in READING_KEYS
        ]
        return cleaning.fill_nulls(self.carried_over, self.fallbacks).select(
            *READING_KEYS, *non_key_cols
        )

    @property
    def statistics(self) -> CleaningStatistics:
        return CleaningStatistics(self.fills, self.fences, self.fallbacks)

    def counts(self) -> DataFrame:
        missing_counts = {
            f"missing_{name}": F.count_if(F.isnull(name)) for name in self.sensors
        }
        outlier_counts = {
            f"outliers_{name}": F.count(_outlier_column_name(name))
            for name in self.sensors
        }
        return _build_stage_metrics(
            "readings",
            (self.raw, {"rows_raw": F.count("*")}),
            (self.keyed, {"rows_keyed": F.count("*")} | missing_counts),
            (self.complete, {"rows_complete": F.count("*")}),
            (self.carried_over, {"rows_final": F.count("*")} | outlier_counts),
        )

    def write(self, folder: str, *, csv_copy: bool = True) -> DataFrame:
        sorted_df = self.table.sortWithinPartitions(MACHINE_ID, *SERIES_ORDER)
        return _write(sorted_df, folder, READINGS, csv_copy)


class FailureCleaner:
    """Cleaning pipeline for the failure log. The raw readings are only used to identify known machines."""

    def __init__(self, raw: DataFrame, raw_readings: DataFrame) -> None:
        self.raw = raw
        self.readings = ReadingCleaner(raw_readings)
        self.keyed = cleaning.keyed(raw, FAILURE_TIME)

    def _fill_and_deduplicate(self) -> DataFrame:
        filled = self.keyed
        repair_cols = existing_columns(self.raw, REPAIR_COLUMNS)
        if repair_cols:
            filled = cleaning.fill_with_median(
                cleaning.fill_with_group_median(filled, FAILURE_TYPE, repair_cols),
                repair_cols,
            )
        return cleaning.deduplicate(filled, LOG_NO)

    def _surviving_machines(self) -> DataFrame:
        """Return the machines left after cleaning: all with a keyed reading, or none if any sensor is entirely null."""
        sensors = self.readings.sensors
        per_machine = self.readings.keyed.groupBy(MACHINE_ID).agg(
            *(F.count(name).alias(name) for name in sensors)
        )
        per_machine, non_null_counts = store_and_observe(
            checkpoint, per_machine, **{name: F.sum(name) for name in sensors}
        )
        machines = per_machine.select(MACHINE_ID, F.lit(True).alias("is_known"))
        return prepare_lookup_table(
            machines if all(non_null_counts.values()) else machines.limit(0)
        )

    @cached_property
    def _judged(self) -> DataFrame:
        tasks = [self._fill_and_deduplicate, self._surviving_machines]
        deduplicated, machines = run_concurrently(self.raw.sparkSession, tasks)
        orphan_count = F.count_if(F.isnull("is_known"))
        flagged, metrics = store_and_observe(
            checkpoint,
            deduplicated.join(machines, MACHINE_ID, "left"),
            orphans=orphan_count,
        )
        if metrics["orphans"]:
            log.warning(
                "Dropping %d failures of machines that have no readings",
                metrics["orphans"],
            )
        return flagged

    @property
    def table(self) -> DataFrame:
        return self._judged.filter("is_known").select(self.raw.columns)

    def counts(self) -> DataFrame:
        final_counts = {
            "rows_orphan": F.count_if(F.isnull("is_known")),
            "rows_final": F.count("is_known"),
        }
        return _build_stage_metrics(
            "failures",
            (self.raw, {"rows_raw": F.count("*")}),
            (self.keyed, {"rows_keyed": F.count("*")}),
            (self._judged, {"rows_distinct": F.count("*")} | final_counts),
        )

    def write(self, folder: str, *, csv_copy: bool = True) -> DataFrame:
        return _write(
            self.table.sortWithinPartitions(MACHINE_ID, FAILURE_TIME, LOG_NO),
            folder,
            FAILURES,
            csv_copy,
        )


def _build_stage_metrics(
    table_name: str, *stages: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    stage_metrics = (
        df.agg(*(expr.alias(name) for name, expr in aggregations.items())).unpivot(
            [], None, "measure", "amount"
        )
        for df, aggregations in stages
    )
    return union_by_name(stage_metrics).select(
        F.lit(table_name).alias("table_name"), "measure", "amount"
    )


def _write(df: DataFrame, folder: str, table_name: str, csv_copy: bool) -> DataFrame:
    written_df = write_parquet(df, table_path(folder, table_name))
    if csv_copy:
        write_csv(written_df, f"{folder}/{table_name}.csv")
    return written_df


def create_cleaners(
    spark: SparkSession, input_folder: str
) -> tuple[ReadingCleaner, FailureCleaner]:
    """Create cleaners for the extracted readings and failures in ``input_folder``."""
    paths = (
        table_path(input_folder, name) for name in (extract.READINGS, extract.FAILURES)
    )
    readings, failures = run_concurrently(
        spark, [partial(spark.read.parquet, path) for path in paths]
    )
    return ReadingCleaner(readings), FailureCleaner(failures, readings)


def write_cleaning_report(
    reading_cleaner: ReadingCleaner, failure_cleaner: FailureCleaner, folder: str
) -> DataFrame:
    """Write and return the row counts per cleaning stage, along with missing-value and outlier counts."""
    report = checkpoint(
        union_by_name(
            run_concurrently(
                reading_cleaner.raw.sparkSession,
                [reading_cleaner.counts, failure_cleaner.counts],
            )
        )
    ).coalesce(1)
    write_csv_report(
        report.filter(F.col("measure").startswith("outliers_")),
        f"{folder}/{OUTLIER_REPORT}",
    )
    write_csv_report(report, f"{folder}/{REPORT}")
    return report


@scratch()
def clean_data(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    csv_copies: bool = True,
    reports: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Clean and write both extracted tables, and return the written readings and failures."""
    reading_cleaner, failure_cleaner = cleaners = create_cleaners(spark, input_folder)
    written_dfs = run_concurrently(
        spark,
        [
            partial(cleaner.write, output_folder, csv_copy=csv_copies)
            for cleaner in cleaners
        ],
    )
    write_parquet(
        reading_cleaner.statistics.to_table(spark),
        table_path(output_folder, STATISTICS),
    )
    if reports:
        write_cleaning_report(reading_cleaner, failure_cleaner, output_folder)
    if reports and reading_cleaner.sensors:
        write_parquet(
            reading_cleaner.distributions(), table_path(output_folder, DISTRIBUTIONS)
        )
    return tuple(written_dfs)


def read_clean(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    paths = (table_path(folder, name) for name in (READINGS, FAILURES))
    return tuple(
        run_concurrently(spark, [partial(spark.read.parquet, path) for path in paths])
    )
