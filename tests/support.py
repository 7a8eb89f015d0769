"""Helpers for building small inputs and comparing tables."""

from __future__ import annotations

import inspect
import io
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from contextvars import ContextVar
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright import workspace
from millwright.operators.frames import create_small_df
from millwright.schemas import TABLE_SCHEMAS

START = datetime(2025, 1, 6)


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(hours=hours, **timedelta_kwargs)


def make_dataframe(
    spark: SparkSession, schema: str, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, using null for missing keys."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [[record.get(name) for name in columns] for record in records], schema
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write dicts as Parquet tables using ``TABLE_SCHEMAS`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scratch_files() -> Iterator[Callable[[], list[Path]]]:
    """Yield a function that lists this test's intermediate outputs and checkpoints that are still on disk."""
    folders = []
    is_tracking = ContextVar("watching", default=False)
    original_write = workspace.write_parquet
    original_checkpoint = ClassicDataFrame.checkpoint

    def spy_write(df: DataFrame, path: str) -> DataFrame:
        folders.extend([path] * is_tracking.get())
        return original_write(df, path)

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        folders.extend(
            [
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            ]
            * is_tracking.get()
        )
        return checkpointed_df

    is_tracking.set(True)
    with (
        patch.object(workspace, "write_parquet", spy_write),
        patch.object(ClassicDataFrame, "checkpoint", spy_checkpoint),
    ):
        yield lambda: [
            path
            for folder in folders
            if (path := Path(folder.removeprefix("file:"))).exists()
        ]


def list_queries(module: ModuleType) -> list[Callable]:
    """Return the module's public functions with the signature ``(spark, folder) -> DataFrame``."""
    query_annotations = {
        "spark": "SparkSession",
        "folder": "str",
        "return": "DataFrame",
    }
    public_members = [
        obj
        for name, obj in vars(module).items()
        if inspect.getmodule(obj) is module and name[0] != "_"
    ]
    return [
        obj
        for obj in public_members
        if getattr(obj, "__annotations__", None) == query_annotations
    ]


def run_queries(
    spark: SparkSession, folder: str, queries: Iterable[Callable]
) -> dict[Callable, Future[pa.Table]]:
    """Run queries concurrently. A query's exception is raised when its future's result is retrieved."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, folder).toArrow())
            for query in queries
        }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def ks_statistic(baseline: Sequence[float], current: Sequence[float]) -> float:
    pooled = np.r_[baseline, current]
    baseline_cdf, current_cdf = (
        np.searchsorted(np.sort(sample), pooled, "right") / len(sample)
        for sample in (baseline, current)
    )
    return float(np.abs(baseline_cdf - current_cdf).max())


def reference_principal_axes(
    data: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top principal axes and their variances. Each axis is signed so its largest loading is positive."""
    _, singular_values, axes = np.linalg.svd(
        data - data.mean(axis=0), full_matrices=False
    )
    signed_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:num_components]
    ]
    return np.array(signed_axes), singular_values[:num_components] ** 2 / (
        len(data) - 1
    )


def values(df: DataFrame, column: str, order_by: str = "reading_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the standard tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        for i in np.flatnonzero(~matches)[:1]:
            context = actual.slice(i, 1).select(actual.column_names[:4]).to_pylist()
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows: {actual_col[i]} != {expected_col[i]} at {context}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column.cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
