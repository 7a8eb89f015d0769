"""Labelled training data in the input format shared by all learners."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.operators.oversampling import class_counts
from millwright.operators.training_data import aligned_features
from millwright.schemas import LABEL
from millwright.workspace import checkpoint, temporary_checkpoint

# Column that lets multiple fits select different subsets of one table, such as folds or weeks.
GROUP = "group"

# Learners run hundreds of small jobs, so each task needs enough values to justify its scheduling overhead.
_MIN_TASK_VALUES = 2**17
_MAX_TASK_VALUES = 16_000_000
_SMALL_TASKS = 8

# Datasets with more values than this are read from their source table instead of being copied.
MAX_COPIED_VALUES = 2**24


class TooFewExamplesError(ValueError):
    """Raised when a class has too few rows for the requested fit."""


def assemble_vectors(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Select ``id`` and ``label``, and assemble the features into a single ``vector`` column."""
    vector = F.array(*aligned_features(df, features)).alias("vector")
    return df.select(column(id_col).alias("id"), LABEL, vector)


@dataclass(frozen=True)
class Examples:
    """A DataFrame of ``id``, ``label`` and ``vector``, with its feature names and class counts.

    For a subset, ``groups`` records the selected groups. If ``in_place`` is set, the rows are read from the source
    table on demand and are never copied to disk.
    """

    rows: DataFrame
    features: Sequence[str]
    counts: Mapping[int, int]
    groups: tuple[int, ...] | None = None
    in_place: bool = False

    @classmethod
    def of(cls, df: DataFrame, id_col: str, features: Sequence[str]) -> Examples:
        return cls(assemble_vectors(df, id_col, features), features, class_counts(df))

    @classmethod
    def of_stored(cls, df: DataFrame, id_col: str, features: Sequence[str]) -> Examples:
        """Like :meth:`of`, for a scan of a table that does not change during the fit. Large tables are read in place.

        Shuffling, sorting, checkpointing and caching would each use more disk space than the table itself. When it is
        read in place, floating-point rounding in a fit's sums depends on how the table is partitioned.
        """
        examples = cls.of(df, id_col, features)
        return replace(
            examples, in_place=examples.size * len(features) > MAX_COPIED_VALUES
        )

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    def require_per_class(self, min_rows: int) -> None:
        if min(self.counts.values()) < min_rows:
            raise TooFewExamplesError(
                f"Each class needs at least {min_rows} rows, but the counts are {dict(self.counts)}"
            )

    def among(self, groups: Iterable[int]) -> Examples:
        """Return the examples whose ``group`` is in ``groups``."""
        groups = tuple(groups)
        counts = {
            label: sum(self.group_sizes.get((group, label), 0) for group in groups)
            for label in (0, 1)
        }
        return Examples(
            self.rows.filter(F.col(GROUP).isin(*groups)),
            self.features,
            counts,
            groups,
            self.in_place,
        )

    @cached_property
    def group_sizes(self) -> Mapping[tuple[int, int], int]:
        """Row counts keyed by ``(group, label)``."""
        return {
            (group, label): count
            for group, label, count in self.rows.groupBy(GROUP, LABEL).count().collect()
        }

    def stored(self) -> Examples:
        """Repartition by id, sort within partitions and checkpoint the rows, unless they are ``in_place``.

        Partitioning affects floating-point rounding, so it is derived from the data alone and never from the cluster.
        The partition count stays small until the partitions reach their size limit.
        """
        return (
            self if self.in_place else replace(self, rows=checkpoint(self._laid_out()))
        )

    @contextmanager
    def temporarily_stored(self) -> Iterator[Examples]:
        """Like :meth:`stored`, but delete the checkpoint on exit. Models fitted within the context remain usable."""
        with (
            nullcontext(self.rows)
            if self.in_place
            else temporary_checkpoint(self._laid_out())
        ) as df:
            yield replace(self, rows=df)

    def _laid_out(self) -> DataFrame:
        num_values = self.size * len(self.features)
        num_partitions = max(
            1,
            min(_SMALL_TASKS, math.ceil(num_values / _MIN_TASK_VALUES)),
            math.ceil(num_values / _MAX_TASK_VALUES),
        )
        return self.rows.repartition(num_partitions, "id").sortWithinPartitions("id")

    def balanced_weights(self) -> dict[int, float]:
        """Return class weights that give both classes equal total weight and sum to the row count over all rows."""
        return {label: self.size / (2 * count) for label, count in self.counts.items()}

    def positive_weights(self) -> dict[int, float]:
        """Return class weights that scale the positive (failure) class to the total weight of the negative class."""
        return {0: 1.0, 1: self.counts[0] / self.counts[1] if self.counts[1] else 1.0}
