"""Cleaning operators: key parsing, imputation, deduplication and orphan failure filtering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.parsing import machine_number, parse_number, parse_time
from millwright.functions.values import column, finite
from millwright.operators.frames import (
    unpivot_finite_values,
    prepare_lookup_table,
    require_columns,
)
from millwright.operators.quantiles import grouped_quantiles, medians
from millwright.operators.series import ChunkedSeries
from millwright.schemas import MACHINE_ID


def with_typed_keys(df: DataFrame, time_col: str) -> DataFrame:
    """Parse the machine tag into a numeric ID, and ``time_col`` into a timestamp if it is a string."""
    require_columns(df, [MACHINE_ID, time_col], "the table to be keyed")
    is_string = dict(df.dtypes)[time_col] == "string"
    return df.withColumns(
        {
            MACHINE_ID: machine_number(MACHINE_ID),
            time_col: parse_time(time_col) if is_string else column(time_col),
        }
    )


def keyed(df: DataFrame, time_col: str) -> DataFrame:
    """Parse the machine ID and timestamp, and drop rows where either is null."""
    return with_typed_keys(df, time_col).filter(
        column(time_col).isNotNull() & column(MACHINE_ID).isNotNull()
    )


def normalize_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert the given columns to double, representing all missing and non-finite values as null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_number(name)
                if dtypes[name] == "string"
                else finite(column(name).cast("double"))
            )
            for name in cols
        }
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls with a per-column fill value. Columns whose fill value is None are left unchanged."""
    non_null_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return df.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value))
            for name, value in non_null_fills.items()
        }
    )


def fill_with_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    df = normalize_missing(df, cols)
    return fill_nulls(
        df, df.agg(*(F.avg(column(name)).alias(name) for name in cols)).first().asDict()
    )


def fill_with_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    df = normalize_missing(df, cols)
    return fill_nulls(df, medians(df, cols))


def fill_with_group_median(
    df: DataFrame, group_col: str, cols: Sequence[str]
) -> DataFrame:
    """Impute missing values with the group median. Rows with a null group key are not imputed."""
    df = normalize_missing(df, cols)
    long_df = unpivot_finite_values(df.dropna(subset=group_col), [group_col], cols)
    per_group = grouped_quantiles(
        long_df, [group_col, "feature"], "value", [0.5]
    ).groupBy(group_col)
    median_cols = {name: f"_median_{name}" for name in cols}
    median_exprs = (
        F.max(F.when(F.col("feature") == name, F.col("quantiles")[0])).alias(
            median_cols[name]
        )
        for name in cols
    )
    return (
        df.join(prepare_lookup_table(per_group.agg(*median_exprs)), group_col, "left")
        .withColumns(
            {
                name: F.coalesce(column(name), column(median_col))
                for name, median_col in median_cols.items()
            }
        )
        .select([column(name) for name in df.columns])
    )


def deduplicate(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the row with the lowest position.

    Map-side aggregation collapses duplicates before the shuffle, so even heavily duplicated rows are cheap.
    """
    dedup_keys = [column(name) for name in df.columns if name != position_col]
    return (
        df.groupBy(dedup_keys)
        .agg(F.min(position_col).alias(position_col))
        .select([column(name) for name in df.columns])
    )


def deduplicate_series(
    df: DataFrame, time_col: str, position_col: str, row_count: int | None = None
) -> ChunkedSeries:
    """Apply :func:`deduplicate` and order each machine's rows by time and position, in a single shuffle.

    Duplicates share a timestamp and chunk boundaries fall between timestamps, so each chunk is deduplicated locally.
    If one timestamp has too many rows for that, deduplication takes a separate shuffle and chunks may split it.
    """
    by_time = ChunkedSeries.of(df, [MACHINE_ID], [time_col], row_count=row_count)
    if by_time.has_crowded_place:
        return ChunkedSeries.of_result(
            deduplicate(df, position_col), [MACHINE_ID], [time_col, position_col]
        )
    return by_time.with_rows(
        deduplicate(by_time.frame, position_col), [time_col, position_col]
    )


def distinct_machines(readings: DataFrame) -> DataFrame:
    """Return the distinct machine IDs as a lookup table suitable for joining to skewed data."""
    return prepare_lookup_table(readings.select(MACHINE_ID).distinct())


def known_failures(failures: DataFrame, machines: DataFrame) -> DataFrame:
    return failures.join(machines, MACHINE_ID, "left_semi").select(failures.columns)


def orphan_failures(failures: DataFrame, machines: DataFrame) -> DataFrame:
    return failures.join(machines, MACHINE_ID, "left_anti").select(failures.columns)
