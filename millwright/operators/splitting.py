"""Train/test splits, folds and samples. Sizes are exact, and results do not depend on input partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import DAY, MICROSECOND, from_micros, to_micros
from millwright.functions.values import column, seeded_uniform
from millwright.operators.quantiles import is_in_bottom_k, as_fraction, select_ranks
from millwright.operators.series import ChunkedSeries, running_sum
from millwright.schemas import LABEL, SPLIT

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
SEED = 42


def _validate_test_share(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return as_fraction(test_share)


def time_cutoff(df: DataFrame, time_col: str, test_share: float = TEST_SHARE) -> Column:
    """Return, as a literal, the first timestamp after the earliest ``1 - test_share`` of all non-null timestamps."""
    train_share = 1 - _validate_test_share(test_share)
    times_df = df.select(to_micros(time_col).alias("time"))
    order_stats = select_ranks(
        times_df,
        lambda row_count: [math.floor(row_count * train_share)],
        DAY / MICROSECOND,
    )["time"]
    return from_micros(next((run.low for run in order_stats.runs.values()), None))


def split_at(df: DataFrame, time_col: str, cutoff: Column) -> DataFrame:
    """Tag rows before the cutoff as train and the rest as test. Rows with a null timestamp are dropped."""
    split = F.when(column(time_col) < cutoff, TRAIN).otherwise(TEST)
    return df.filter(column(time_col).isNotNull()).withColumn(SPLIT, split)


def split_by_time(
    df: DataFrame, time_col: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Hold out the latest rows to evaluate a model on future data. Equal timestamps stay in the same split."""
    return split_at(df, time_col, time_cutoff(df, time_col, test_share))


def split_at_random(
    df: DataFrame,
    id_col: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    stratify_by: str | None = LABEL,
) -> DataFrame:
    """Randomly hold out ``test_share`` of each stratum, rounded to the nearest row."""
    fraction = _validate_test_share(test_share)
    randomised_df = df.withColumn("_draw", seeded_uniform(seed, id_col))
    series = ChunkedSeries.of(
        randomised_df, [stratify_by] if stratify_by else [], ["_draw", id_col]
    )
    ranked_df = series.accumulate(
        _position=running_sum(F.lit(1)), _rows=running_sum(F.lit(1), "all")
    ).to_frame()
    is_test = (2 * F.col("_position") - 1) * fraction.denominator <= 2 * F.col(
        "_rows"
    ) * fraction.numerator
    return ranked_df.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN)).drop(
        "_draw", "_position", "_rows"
    )


def with_folds(df: DataFrame, id_col: str, num_folds: int) -> DataFrame:
    """Add a 1-based, stratified ``fold_no`` by splitting labels 0 and 1 each into equal-sized ranges in id order."""
    ids_by_label = {
        f"label_{label}": F.when(F.col(LABEL) == label, column(id_col))
        for label in (0, 1)
    }

    def get_fold_starts(row_count: int) -> list[int]:
        return [
            start
            for fold in range(1, num_folds)
            if (start := math.ceil(Fraction(fold * row_count, num_folds))) < row_count
        ]

    order_stats = select_ranks(
        df.withColumns(ids_by_label).select(*ids_by_label), get_fold_starts
    )
    boundary_conditions = (
        ids_by_label[name] >= stats.value(start)
        for name, stats in order_stats.items()
        for start in get_fold_starts(stats.count)
    )
    return df.withColumn(
        "fold_no",
        sum(
            (F.when(condition, 1).otherwise(0) for condition in boundary_conditions),
            F.lit(1),
        ),
    )


def select_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the train or test rows, without the split column."""
    return df.filter(F.col(SPLIT) == split_name).drop(SPLIT)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return train_df.withColumn(SPLIT, F.lit(TRAIN)).unionByName(
        test_df.withColumn(SPLIT, F.lit(TEST))
    )


def sample_rows(
    df: DataFrame, id_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows, or all rows if there are fewer, without a shuffle."""
    sort_exprs = [seeded_uniform(seed, id_col), F.xxhash64(column(id_col))]
    return df.filter(is_in_bottom_k(df, sort_exprs, lambda _: sample_size))
