"""DataFrame helpers for adding columns without name collisions, parallel row numbering, and checkpointing loops."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.operators.lookups import LookupTable
from millwright.session import get_parallelism
from millwright.sources.files import write_parquet
from millwright.sources.storage import remove_folder
from millwright.workspace import materialize, new_folder_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_column_name(frame: DataFrame) -> str:
    existing_names = {name.lower() for name in frame.columns}
    return next(
        name for suffix in count() if (name := f"_held_{suffix}") not in existing_names
    )


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    name = unused_column_name(frame)
    nested = frame.withColumn(name, struct_col)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def left_join_as_struct(
    frame: DataFrame, lookup: DataFrame, *salt_by: Column, **keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` as a struct column, null if unmatched, and return the result and that column's name.

    ``keys`` maps lookup column names to expressions on ``frame``, compared with null-safe equality. The lookup table
    is broadcast only if its measured size is small. Otherwise, hot keys are salted using ``salt_by``.
    """
    lookup, keys = LookupTable.of(lookup).salted(frame, keys, salt_by)
    # Compute the join keys once as columns. Inlining them in the join condition would shuffle their inputs too.
    key_cols = {}
    for key, expr in keys.items():
        key_cols[key] = unused_column_name(frame)
        frame = frame.withColumn(key_cols[key], expr)
    struct_name = unused_column_name(frame)
    lookup_structs = lookup.select(F.struct("*").alias(struct_name))
    condition = reduce(
        operator.and_,
        (
            F.col(col).eqNullSafe(F.col(struct_name)[key])
            for key, col in key_cols.items()
        ),
    )
    return (
        frame.join(lookup_structs, condition, "left").drop(*key_cols.values()),
        struct_name,
    )


def materialize_with_row_id(frame: DataFrame, id_col: str = "serial") -> DataFrame:
    """Add a unique id to every row, including duplicates, and materialize so that retries cannot change the ids."""
    return materialize(frame.withColumn(id_col, F.monotonically_increasing_id()))


def with_offsets(
    frame: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer expression in ``values``.

    Rows are range-partitioned by ``order_by``, and only per-partition totals are collected. Tied rows share a
    partition, so ``order_by`` should end with a unique column. The input is read twice, so it should be materialized
    or cheap to recompute.
    """
    n_partitions = get_parallelism(frame.sparkSession)
    pid_col = unused_column_name(frame)
    partitioned = materialize(
        frame.repartitionByRange(n_partitions, *order_by).withColumn(
            pid_col, F.spark_partition_id()
        )
    )
    sums = partitioned.groupBy(pid_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    totals = {row[pid_col]: row for row in sums.collect()}
    window = (
        Window.partitionBy(pid_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def compute_offset(name: str, value: Column) -> Column:
        starts = accumulate(
            (totals[pid][name] if pid in totals else 0 for pid in range(n_partitions)),
            initial=0,
        )
        return (
            F.from_json(F.lit(str(list(starts))), "array<bigint>")[F.col(pid_col)]
            + F.sum(value).over(window)
            - value
        )

    return partitioned.withColumns(
        {name: compute_offset(name, value) for name, value in values.items()}
    ).drop(pid_col)


class RollingCheckpoint:
    """Checkpoint successive versions of a DataFrame to shared storage, keeping disk usage bounded across iterations.

    Each checkpoint deletes its own shuffle files and the previous checkpoint. The last one is deleted on context exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> RollingCheckpoint:
        return self

    def __exit__(self, *_: object) -> None:
        self._keep_newest(0)

    def store(self, frame: DataFrame) -> DataFrame:
        self._folders.append(new_folder_path(self._spark, "step"))
        previous_setting = self._spark.conf.get(SHUFFLE_CLEANUP)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            checkpointed = write_parquet(frame, self._folders[-1])
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
        self._keep_newest(1)
        return checkpointed

    def _keep_newest(self, max_versions: int) -> None:
        while len(self._folders) > max_versions:
            remove_folder(self._spark, self._folders.pop(0))
