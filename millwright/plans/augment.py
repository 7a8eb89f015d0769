"""Augmentation job: add calendar, rolling, lag, failure and interaction columns to clean readings in one shuffle."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.interactions import (
    RATIO_OR_NULL,
    RATIO_OR_ZERO,
    RatioConfig,
    product_features,
    ratio_features,
)
from millwright.functions.sql_text import quoted
from millwright.functions.times import calendar_parts, off_hours_flags
from millwright.functions.values import column
from millwright.operators import windows
from millwright.operators.correlation import top_target_correlations
from millwright.operators.failures import (
    LABEL_COLUMNS,
    NEXT_LOG_NO,
    FailureHistory,
    FailureLabels,
    failure_timeline,
)
from millwright.operators.frames import (
    numeric_columns,
    existing_columns,
    require_columns,
)
from millwright.operators.scaling import Scaler
from millwright.operators.windows import RollingWindowSpec
from millwright.plans.clean import read_clean
from millwright.schemas import READING_KEYS, READING_TIME, SENSORS
from millwright.sources.files import table_path, write_parquet
from millwright.workspace import scratch

log = logging.getLogger(__name__)

READINGS = "augmented_readings"
SCALER = "scaler"
CORRELATIONS = "target_correlations"
CORRELATED_LABEL = "failure_soon"

# Column metadata key that flags a column as still needing standardisation.
_UNSCALED_METADATA_KEY = "millwright.unscaled"
# Metadata key on a compact table's time column. It holds the config needed to recompute the omitted columns.
_CONFIG_METADATA_KEY = "millwright.recipe"


@dataclass(frozen=True)
class AugmentationConfig:
    """Settings for the columns to add. Start from a preset and override fields with ``dataclasses.replace``."""

    night_hours: tuple[int, int] = (18, 5)
    window_sizes: Sequence[int] = windows.WINDOW_SIZES
    rolling: RollingWindowSpec = windows.PAST_ONLY
    lags: Sequence[int] = windows.LAGS
    labels: FailureLabels | None = FailureLabels()
    failure_history: FailureHistory = FailureHistory()
    ratio: RatioConfig = RATIO_OR_NULL
    standardise: bool = False
    never_scaled: Sequence[str] = ()
    anomaly_window: int | None = None
    # Only flag the columns to standardise, and defer the scaling to the feature job.
    defer_scaling: bool = False
    # Omit changes, products and ratios when writing an unscaled table. ``read_augmented`` recomputes them per row.
    compact: bool = False

    @property
    def rows_back(self) -> int:
        return max([self.anomaly_window or 0, *self.window_sizes, *self.lags])

    def for_features(self) -> AugmentationConfig:
        """Return the cheapest config that yields the same features, for a table that only the feature job reads.

        Scoring anomalies here removes that job's only shuffle; standardising does not change the scores. Deferring
        the scaling to that job, which needs the moments anyway, avoids computing all windows twice.
        """
        return replace(
            self,
            anomaly_window=self.anomaly_window or windows.ANOMALY_WINDOW,
            defer_scaling=True,
        )

    def apply(self, readings_df: DataFrame, failures_df: DataFrame) -> DataFrame:
        """Return one row per reading with all added columns, before any scaling."""
        require_columns(readings_df, READING_KEYS, "the readings to augment")
        sensors = existing_columns(readings_df, SENSORS)
        rules = [rule for rule in (self.labels, self.failure_history) if rule]
        series = failure_timeline(
            readings_df, failures_df, *rules, history=self.rows_back
        )
        series = windows.with_lags(series, sensors, self.lags).drop(NEXT_LOG_NO)
        if self.anomaly_window:
            rolling_spec = windows.rolling(self.window_sizes, self.rolling)
            rolling_df = windows.anomaly_scores(
                series, sensors, self.anomaly_window, along_with=[rolling_spec]
            )
        else:
            rolling_df = windows.rolling_statistics(
                series, sensors, self.window_sizes, self.rolling
            )
        calendar = calendar_parts(READING_TIME) | off_hours_flags(
            READING_TIME, self.night_hours
        )
        interactions = product_features(sensors) | ratio_features(sensors, self.ratio)
        df = windows.with_changes(rolling_df, sensors, self.lags).withColumns(
            calendar | interactions
        )

        leading_cols = [*readings_df.columns, *calendar]
        trailing_cols = [
            *existing_columns(df, [name for rule in rules for name in rule.columns()]),
            *interactions,
        ]
        middle_cols = [
            name for name in df.columns if name not in {*leading_cols, *trailing_cols}
        ]
        return df.selectExpr(*map(quoted, leading_cols + middle_cols + trailing_cols))

    def scaled_columns(self, df: DataFrame) -> list[str]:
        anomaly_cols = windows.anomaly_columns(SENSORS)
        return numeric_columns(
            df, {*READING_KEYS, *LABEL_COLUMNS, *anomaly_cols, *self.never_scaled}
        )


# No feature uses current or future data, and nothing is fitted on the test period.
PAST_ONLY = AugmentationConfig()

# Windows and failure history include the current timestamp, and features are standardised over all rows.
INCLUSIVE = AugmentationConfig(
    night_hours=(20, 6),
    rolling=RollingWindowSpec(lone_value_has_zero_std=True),
    labels=FailureLabels("last_logged"),
    failure_history=FailureHistory(includes_now=True),
    ratio=RATIO_OR_ZERO,
    standardise=True,
)

# For data whose outcomes are not known yet.
UNLABELLED = AugmentationConfig(
    rolling=windows.UP_TO_CURRENT,
    labels=None,
    standardise=True,
    never_scaled=("is_night", "is_weekend"),
)

PRESETS = {"past_only": PAST_ONLY, "inclusive": INCLUSIVE, "unlabelled": UNLABELLED}


def unscaled_columns(augmented_df: DataFrame) -> list[str]:
    """Return the columns whose scaling was deferred."""
    return [
        field.name
        for field in augmented_df.schema
        if field.metadata.get(_UNSCALED_METADATA_KEY)
    ]


def read_augmented(spark: SparkSession, folder: str) -> DataFrame:
    """Read the augmented table from a folder, recomputing any columns omitted by compact storage."""
    stored_df = spark.read.parquet(table_path(folder, READINGS))
    json_configs = [
        field.metadata[_CONFIG_METADATA_KEY]
        for field in stored_df.schema
        if _CONFIG_METADATA_KEY in field.metadata
    ]
    if not json_configs:
        return stored_df
    (lags, ratio, unscaled_flags), sensors = json.loads(
        json_configs[0]
    ), existing_columns(stored_df, SENSORS)
    interactions = product_features(sensors) | ratio_features(
        sensors, RatioConfig(*ratio)
    )
    df = windows.with_changes(stored_df, sensors, lags).withColumns(interactions)
    return df.select(
        [
            column(name).alias(name, metadata={_UNSCALED_METADATA_KEY: flag})
            for name, flag in unscaled_flags.items()
        ]
    )


def _to_compact_table(df: DataFrame, augmentation: AugmentationConfig) -> DataFrame:
    sensors = existing_columns(df, SENSORS)
    lags = list(augmentation.lags)
    unscaled_flags = {
        field.name: field.metadata.get(_UNSCALED_METADATA_KEY, False)
        for field in df.schema
    }
    change_cols = [
        f"{name}_{suffix}_{k}"
        for name in sensors
        for suffix in ("change", "pct_change")
        for k in lags
    ]
    compact_df = df.drop(
        *change_cols,
        *product_features(sensors),
        *ratio_features(sensors, augmentation.ratio),
    )
    return compact_df.withMetadata(
        READING_TIME,
        {
            _CONFIG_METADATA_KEY: json.dumps(
                [lags, astuple(augmentation.ratio), unscaled_flags]
            )
        },
    )


@scratch()
def augment_data(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    augmentation: AugmentationConfig = INCLUSIVE,
    *,
    reports: bool = True,
) -> DataFrame:
    """Augment the clean tables in a folder and return the stored result.

    Also writes the fitted scaler, if any, and a report of the features most positively correlated with imminent failure.
    """
    df = augmentation.apply(*read_clean(spark, input_folder))
    if augmentation.standardise and augmentation.defer_scaling:
        cols_to_scale = set(augmentation.scaled_columns(df))
        df = df.select(
            [
                column(name).alias(
                    name, metadata={_UNSCALED_METADATA_KEY: name in cols_to_scale}
                )
                for name in df.columns
            ]
        )
    elif augmentation.standardise:
        # Computing the wide table twice from the narrow one is cheaper than writing it twice.
        scaler = Scaler.fit(df, augmentation.scaled_columns(df))
        write_parquet(scaler.to_table(spark), table_path(output_folder, SCALER))
        df = scaler.apply(df)
    if augmentation.compact and (
        augmentation.defer_scaling or not augmentation.standardise
    ):
        write_parquet(
            _to_compact_table(df, augmentation), table_path(output_folder, READINGS)
        )
        stored_df = read_augmented(spark, output_folder)
    else:
        stored_df = write_parquet(df, table_path(output_folder, READINGS))
    if reports and CORRELATED_LABEL not in stored_df.columns:
        log.warning(
            "Skipping the correlations, because there is no column %s", CORRELATED_LABEL
        )
    elif reports:
        # Standardising replaces nulls with zeros, but otherwise does not affect correlations.
        filled_df = stored_df.fillna(0, unscaled_columns(stored_df))
        correlations_df = top_target_correlations(
            filled_df, augmentation.scaled_columns(stored_df), CORRELATED_LABEL
        )
        write_parquet(correlations_df, table_path(output_folder, CORRELATIONS))
    return stored_df
