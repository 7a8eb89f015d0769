"""DataFrame reshaping and join helpers shared across operators."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from millwright.functions.sql_text import finite_or_default, quoted
from millwright.functions.values import column
from millwright.workspace import checkpoint, store_and_observe

BROADCAST_SETTING = "spark.millwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20


def require_columns(df: DataFrame, cols: Iterable[str], description: str) -> None:
    missing = [name for name in cols if name not in df.columns]
    if missing:
        raise ValueError(f"No column {', '.join(missing)} in {description}")


def existing_columns(df: DataFrame, cols: Iterable[str]) -> list[str]:
    """Return the names in ``cols`` that exist in the DataFrame."""
    available = set(df.columns)
    return [name for name in cols if name in available]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric and boolean column names, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in exclude
    ]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted statistics) via Arrow, so the JVM reads it without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge DataFrames that each have at most one row per key. Null keys match, and ``keys`` may be empty."""
    unioned_df = union_by_name(dfs)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*agg_exprs)


def unpivot_finite_values(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str = "feature",
) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable_col`` and ``value`` columns, keeping only finite values."""
    explode_expr = f"posexplode(array({', '.join(finite_or_default(name, 'null') for name in value_cols)})) AS (_at, value)"
    finite_df = df.selectExpr(*map(quoted, id_cols), explode_expr).where(
        "value IS NOT NULL"
    )
    return finite_df.select(
        *id_cols, F.get(F.lit(list(value_cols)), "_at").alias(variable_col), "value"
    )


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for joining to a large DataFrame.

    The table is checkpointed and its size estimated. A small table is broadcast to avoid a shuffle. A large
    one enters the join as a plain scan, the plan shape that AQE skew join optimization requires.
    If hot keys are expected and the table is large, use the salted join in :mod:`millwright.operators.lookups`.
    """
    return prepare_lookup_with_stats(df)[0]


def prepare_lookup_with_stats(
    df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, bool, dict[str, Any]]:
    """Return the :func:`prepare_lookup_table` result, whether it is broadcast, and the requested aggregates."""
    row_bytes = reduce(operator.add, map(_estimate_field_bytes, df.schema))
    checkpointed_df, stats = store_and_observe(
        checkpoint, df, _bytes=F.sum(row_bytes), **agg_exprs
    )
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    is_small = (stats.pop("_bytes") or 0) <= broadcast_threshold
    return (
        F.broadcast(checkpointed_df) if is_small else checkpointed_df,
        is_small,
        stats,
    )


def _estimate_field_bytes(field: StructField) -> Column:
    fixed_bytes = F.lit(16).cast("bigint")
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return fixed_bytes + F.coalesce(
            F.octet_length(column(field.name).cast("string")), F.lit(0)
        )
    return fixed_bytes
