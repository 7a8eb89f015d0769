"""Feature selection: build train and test tables without constant or redundant features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millwright.functions.values import zero_filled_array
from millwright.operators.correlation import mean_and_covariance
from millwright.operators.frames import numeric_columns, create_small_df
from millwright.operators.splitting import (
    TEST,
    TEST_SHARE,
    TRAIN,
    select_split,
    split_at,
    time_cutoff,
)
from millwright.operators.training_data import LEAKAGE_COLUMNS
from millwright.plans import augment
from millwright.schemas import READING_KEYS, READING_TIME
from millwright.session import run_concurrently
from millwright.sources.files import table_path, write_parquet

SELECTION_TABLE = "feature_selection"
MAX_CORRELATION = 0.95

_DECISIONS_SCHEMA = "feature string, train_rows bigint, is_constant boolean, kept boolean, covered_by string, correlation double"


class FeatureDecision(NamedTuple):
    """Selection result for one feature. If redundant, includes the most correlated kept feature and their correlation."""

    feature: str
    train_rows: int
    is_constant: bool
    kept: bool
    covered_by: str | None = None
    correlation: float | None = None


@dataclass(frozen=True)
class FeatureSelection:
    choices: Sequence[FeatureDecision]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        threshold: float = MAX_CORRELATION,
    ) -> FeatureSelection:
        """Select each non-constant feature unless its absolute correlation with an already selected one exceeds ``threshold``.

        Missing values are treated as 0. Correlations are rounded so that row order cannot affect the selection.
        """
        row_count = train_df.count()
        _, covariance = mean_and_covariance(
            train_df, zero_filled_array(features), len(features)
        )
        stddevs = np.sqrt(np.diag(covariance))
        selected_indices = []
        decisions = []
        for i, name in enumerate(features if row_count else []):
            if stddevs[i] == 0:
                decisions.append(
                    FeatureDecision(name, row_count, is_constant=True, kept=False)
                )
                continue
            correlations = (
                covariance[i, selected_indices]
                / (stddevs[i] * stddevs[selected_indices])
            ).round(10)
            if np.abs(correlations).max(initial=0) > threshold:
                max_index = np.abs(correlations).argmax()
                decisions.append(
                    FeatureDecision(
                        name,
                        row_count,
                        False,
                        False,
                        features[selected_indices[max_index]],
                        correlations[max_index],
                    )
                )
            else:
                decisions.append(
                    FeatureDecision(name, row_count, is_constant=False, kept=True)
                )
                selected_indices.append(i)
        return cls(decisions)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.drop(
            *(decision.feature for decision in self.choices if not decision.kept)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.choices, _DECISIONS_SCHEMA)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureSelection:
        return cls(
            [
                FeatureDecision(*row)
                for row in spark.read.parquet(
                    table_path(folder, SELECTION_TABLE)
                ).collect()
            ]
        )


def select_features(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    threshold: float = MAX_CORRELATION,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Select features on the augmented table's train split, write both splits and the decisions, and return the decisions."""
    augmented = augment.read_augmented(spark, input_folder)
    split_df = split_at(
        augmented, READING_TIME, time_cutoff(augmented, READING_TIME, test_share)
    )
    features = numeric_columns(augmented, {*READING_KEYS, *LEAKAGE_COLUMNS})
    selection = FeatureSelection.fit(select_split(split_df, TRAIN), features, threshold)
    tables = {SELECTION_TABLE: selection.to_table(spark)}
    tables |= {
        name: selection.apply(select_split(split_df, name)) for name in (TRAIN, TEST)
    }
    write_tasks = [
        partial(write_parquet, df, table_path(output_folder, name))
        for name, df in tables.items()
    ]
    return run_concurrently(spark, write_tasks)[0]
