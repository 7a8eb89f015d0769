"""Exact window functions over ordered groups, tolerant of data skew.

A plain ``Window.partitionBy(machine)`` sends a machine's whole history to one task. Here, large groups
are split into consecutive chunks of similar size and the window runs per chunk, still in one shuffle:

* Windows with a fixed lookback stay exact because each chunk also receives a copy of the rows just
  before it. These overlap rows are dropped at the end.
* Running aggregates stay exact because each chunk's result is merged with the partial aggregates of
  the other chunks.

Chunk boundaries come from a sample whose size scales with the cluster, not the data. The sample only
affects load balancing, never the result.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millwright.functions.sql_text import quoted
from millwright.functions.values import column
from millwright.operators.frames import join_null_safe, union_by_name
from millwright.session import get_parallelism
from millwright.sources.files import MICROSECOND_TIMESTAMP_OPTIONS
from millwright.workspace import checkpoint, store_and_count

MIN_CHUNK_SETTING = "spark.millwright.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 8192
CHUNKS_PER_TASK = 4
MAX_CHUNKS = 16384
_MAX_TASK_ROWS = 2**23

# Sampled rows per chunk: enough to balance the chunks and keep the overlap overhead within 10%.
_MIN_SAMPLED_ROWS = 64
_SAMPLED_ROWS_PER_HISTORY_ROW = 10

_PIECE = "_piece"
_HOME_PIECE = "_home_piece"
_IS_MARKER = "_is_marker"
_IS_ORIGINAL = f"{_PIECE} = {_HOME_PIECE}"

WindowExtent = Literal["past", "future", "all"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows up to the current row, from it onwards, or over the whole group.

    ``aggregate`` must give the same result when applied to its own partial results, and ``combine``
    must merge two partial results, ignoring nulls.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reach: WindowExtent


def running_sum(value: Column | str, extent: WindowExtent = "past") -> RunningAggregate:
    return RunningAggregate(
        column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b), extent
    )


def running_max(value: Column | str, extent: WindowExtent = "past") -> RunningAggregate:
    return RunningAggregate(column(value), F.max, F.greatest, extent)


def running_min(value: Column | str, extent: WindowExtent = "past") -> RunningAggregate:
    return RunningAggregate(column(value), F.min, F.least, extent)


@dataclass(frozen=True)
class ChunkedSeries:
    """Rows partitioned into ordered chunks. Add columns step by step, then call :meth:`to_frame`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    history: int
    # None if no group is large enough to need splitting.
    cuts: _ChunkBoundaries | None

    @classmethod
    def of(
        cls,
        input_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        history: int = 0,
        markers: DataFrame | None = None,
        row_count: int | None = None,
    ) -> ChunkedSeries:
        """Build a series grouped by ``keys`` and ascending in ``order_by``, which must be unique within a group.

        ``history`` is the maximum window lookback in rows. ``markers`` are extra rows, such as events, that
        feed running aggregates but do not count towards the lookback. The input is read more than once, so
        materialise it first if it is expensive. Pass ``row_count``, or a rough bound on it, to skip a count.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        df = input_df.withColumn(_IS_MARKER, F.lit(False))
        if markers is not None:
            df = union_by_name([df, markers.withColumn(_IS_MARKER, F.lit(True))])
        row_count = df.count() if row_count is None else row_count
        num_tasks, chunk_rows = _plan_partitioning(
            input_df.sparkSession, row_count, history
        )
        boundaries = (
            _ChunkBoundaries.sample(
                df, keys, order_by, history, row_count // num_tasks, chunk_rows
            )
            if num_tasks > 1
            else None
        )
        if boundaries is None:
            unsplit_df = df.withColumns({_PIECE: F.lit(0), _HOME_PIECE: F.lit(0)})
            return cls(
                (
                    unsplit_df.repartition(num_tasks, *keys)
                    if keys
                    else unsplit_df.repartition(1)
                ),
                keys,
                order_by,
                history,
                None,
            )
        return cls(
            boundaries.assign(df, history > 0).repartition(num_tasks, *keys, _PIECE),
            keys,
            order_by,
            history,
            boundaries,
        )

    @classmethod
    def of_result(
        cls,
        input_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        history: int = 0,
    ) -> ChunkedSeries:
        """Like :meth:`of`, but checkpoint the input first. Use it when the input is expensive to compute."""
        checkpointed_df, row_count = store_and_count(checkpoint, input_df)
        return cls.of(
            checkpointed_df, keys, order_by, history=history, row_count=row_count
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, valid for window frames that look back at most ``history`` rows."""
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    @property
    def _partition(self) -> tuple[str, ...]:
        return self.keys if self.keys and self.cuts is None else (*self.keys, _PIECE)

    @property
    def has_crowded_place(self) -> bool:
        """Whether rows with the same group and sort key fill more than one chunk."""
        return self.cuts is not None and self.cuts.has_ties

    def with_rows(self, df: DataFrame, order_by: Sequence[str] = ()) -> ChunkedSeries:
        """Replace the input with ``df``, a transformation of :attr:`frame` that keeps every row in its chunk.

        ``order_by`` may extend the current sort key with tiebreakers. The series must have no lookback history.
        """
        boundaries = self.cuts and replace(self.cuts, source=df)
        return replace(
            self, frame=df, order=tuple(order_by) or self.order, cuts=boundaries
        )

    def require_history(self, lookback: int) -> None:
        if lookback > self.history:
            raise ValueError(
                f"A window looks {lookback} rows back, but the series keeps a history of {self.history}"
            )

    def with_columns(self, columns: Mapping[str, Column]) -> ChunkedSeries:
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def drop(self, *columns: str) -> ChunkedSeries:
        return replace(self, frame=self.frame.drop(*columns))

    def without_markers(self) -> ChunkedSeries:
        return replace(self, frame=self.frame.filter(f"NOT {_IS_MARKER}"))

    def accumulate(self, **aggregates: RunningAggregate) -> ChunkedSeries:
        """Add running aggregates, with any window extent, over input columns."""
        df = self.frame
        is_original = F.expr(_IS_ORIGINAL if self.history else "true")
        chunk_windows = {
            extent: self._within_piece(extent)
            for extent in {agg.reach for agg in aggregates.values()}
        }
        # Looking ahead needs a descending sort. Doing it first leaves the rows ascending for later steps.
        for is_lookahead in (True, False):
            df = df.withColumns(
                {
                    name: agg.aggregate(F.when(is_original, agg.value)).over(
                        chunk_windows[agg.reach]
                    )
                    for name, agg in aggregates.items()
                    if (agg.reach == "future") == is_lookahead
                }
            )
        if "future" in chunk_windows:
            df = df.selectExpr(
                *map(quoted, dict.fromkeys([*self.frame.columns, *aggregates]))
            )
        if self.cuts is None:
            return replace(self, frame=df)
        cross_chunk_windows = {
            extent: self._other_pieces(extent) for extent in chunk_windows
        }
        cross_chunk_aggs = {
            f"_around_{name}": agg.aggregate(agg.aggregate(column(name))).over(
                cross_chunk_windows[agg.reach]
            )
            for name, agg in aggregates.items()
        }
        merged = {
            name: (F.coalesce if agg.reach == "all" else agg.combine)(
                column(f"_around_{name}"), column(name)
            )
            for name, agg in aggregates.items()
        }
        df = self.cuts.join_figures(
            df, {name: agg.value for name, agg in aggregates.items()}, cross_chunk_aggs
        )
        return replace(self, frame=df.withColumns(merged).drop(*cross_chunk_aggs))

    def forward_fill(self, columns: Sequence[str]) -> ChunkedSeries:
        """Fill nulls in the given input columns with the group's last preceding non-null value."""
        running_window = self._within_piece("past")
        df = self.frame.withColumns(
            {name: F.last(column(name), True).over(running_window) for name in columns}
        )
        if self.cuts is None or not columns:
            return replace(self, frame=df)
        prior_chunks_window = self._other_pieces("past")
        inputs = {}
        prior_values = {}
        for name in columns:
            inputs |= {
                name: column(name),
                f"_at_{name}": F.when(column(name).isNotNull(), F.struct(*self.order)),
            }
            prior_values[f"_before_{name}"] = F.last(
                F.max_by(column(name), column(f"_at_{name}")), True
            ).over(prior_chunks_window)
        merged = {
            name: F.coalesce(column(name), column(f"_before_{name}"))
            for name in columns
        }
        return replace(
            self,
            frame=self.cuts.join_figures(df, inputs, prior_values)
            .withColumns(merged)
            .drop(*prior_values),
        )

    def to_frame(
        self, final_transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return each input row once with the added columns, dropping marker and overlap rows.

        ``final_transform`` receives every chunk complete, sorted and within a single partition.
        """
        df = self.without_markers().frame
        if final_transform is not None:
            df = final_transform(df.sortWithinPartitions(*self._partition, *self.order))
        return (df.filter(_IS_ORIGINAL) if self.history else df).drop(
            _PIECE, _HOME_PIECE, _IS_MARKER
        )

    def _within_piece(self, extent: WindowExtent) -> WindowSpec:
        window = (
            self.window.orderBy(*map(F.desc, self.order))
            if extent == "future"
            else self.window
        )
        end = Window.unboundedFollowing if extent == "all" else Window.currentRow
        return window.rowsBetween(Window.unboundedPreceding, end)

    def _other_pieces(self, extent: WindowExtent) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(
            F.desc(_PIECE) if extent == "future" else _PIECE
        )
        return window.rowsBetween(
            Window.unboundedPreceding,
            Window.unboundedFollowing if extent == "all" else -1,
        )


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the minimum chunk size, in rows, for splitting a large group."""
    return int(spark.conf.get(MIN_CHUNK_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))


def _plan_partitioning(
    spark: SparkSession, row_count: int, history: int
) -> tuple[int, int]:
    """Return the number of tasks and the rows per chunk.

    Tasks are sized by row count because adaptive execution uses bytes and cannot account for columns added later.
    """
    min_chunk_rows = get_min_chunk_rows(spark)
    parallelism = min(get_parallelism(spark), math.ceil(row_count / min_chunk_rows))
    num_tasks = max(1, parallelism, math.ceil(row_count / _MAX_TASK_ROWS))
    return num_tasks, max(
        min_chunk_rows,
        history + 1,
        math.ceil(row_count / min(MAX_CHUNKS, CHUNKS_PER_TASK * num_tasks)),
    )


@dataclass(frozen=True)
class _ChunkBoundaries:
    """The split points of large groups as a sorted array literal. Each holds a chunk's start and its lookback start."""

    source: DataFrame
    keys: Sequence[str]
    place: Column
    array: Column
    count: int
    group_hashes: Sequence[int]
    has_ties: bool

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        history: int,
        task_rows: int,
        chunk_rows: int,
    ) -> _ChunkBoundaries | None:
        """Sample chunk boundaries for groups larger than ``task_rows``. Return None if there are none."""
        sort_key = F.struct(
            (F.struct(*keys) if keys else F.lit(0)).alias("group"),
            F.struct(*order_by).alias("order"),
        )
        stride = min(
            chunk_rows, max(_MIN_SAMPLED_ROWS, _SAMPLED_ROWS_PER_HISTORY_ROW * history)
        )
        fraction = stride / chunk_rows
        sampled_df = df.sample(fraction, seed=0).select(
            sort_key.alias("start"), _IS_MARKER
        )

        # Going back ``history`` sampled rows covers at least as many input rows.
        window_sql = f"PARTITION BY start.group, {_IS_MARKER} ORDER BY start.order"
        group_size_sql = f"count(*) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        boundaries_df = sampled_df.selectExpr(
            "start",
            f"if({_IS_MARKER}, null, lag(start, {history}) OVER ({window_sql})) AS history_start",
            "xxhash64(start.group) AS group_hash",
            f"row_number() OVER ({window_sql}) % {stride} = 0 AND {group_size_sql} >= {int(task_rows * fraction)} AS is_cut",
        ).filter("is_cut")
        # There is about one boundary per chunk. The limit is never reached; it only avoids a shuffle for the sort.
        json_df = (
            boundaries_df.orderBy("start")
            .limit(4 * MAX_CHUNKS)
            .select(F.to_json(F.struct("*"), MICROSECOND_TIMESTAMP_OPTIONS))
        )
        boundaries = [json.loads(text) for (text,) in json_df.collect()]
        if not boundaries:
            return None
        _propagate_marker_history(boundaries)
        array = F.from_json(
            F.lit(json.dumps(boundaries)),
            ArrayType(boundaries_df.schema),
            MICROSECOND_TIMESTAMP_OPTIONS,
        )
        has_ties = any(
            left["start"] == right["start"] for left, right in pairwise(boundaries)
        )
        return cls(
            df,
            keys,
            sort_key,
            array,
            len(boundaries),
            sorted({boundary["group_hash"] for boundary in boundaries}),
            has_ties,
        )

    def assign(self, df: DataFrame, with_history: bool = False) -> DataFrame:
        """Assign each row to a chunk. If ``with_history``, also copy it into later chunks whose lookback covers it."""
        search_fields = (
            {_HOME_PIECE: "start", "_last_piece": "history_start"}
            if with_history
            else {_HOME_PIECE: "start"}
        )
        df = df.withColumns(
            {"_place": self.place} | dict.fromkeys(search_fields, F.lit(0))
        )
        # Count the boundaries at or before each row with an 8-ary search, one octal digit per projection, to stay in codegen.
        for digit in reversed(range(len(f"{self.count:o}"))):
            df = df.withColumns(
                {
                    name: self._advance(name, field, 8**digit)
                    for name, field in search_fields.items()
                }
            )
        chunk_ids_sql = f"explode(sequence({_HOME_PIECE}, if({_IS_MARKER}, {_HOME_PIECE}, _last_piece)))"
        return df.withColumn(
            _PIECE, F.expr(chunk_ids_sql if with_history else _HOME_PIECE)
        ).drop("_place", "_last_piece")

    def _advance(self, index_col: str, field: str, step: int) -> Column:
        bounds = self.array[field]
        sort_key = F.col("_place")
        next_index = F.col(index_col)
        for offset in range(step, min(8 * step - 1, self.count) + 1, step):
            is_at_or_after = (
                F.get(bounds, F.expr(f"{index_col} + {offset - 1}")) <= sort_key
            )
            next_index = F.when(
                is_at_or_after, F.expr(f"{index_col} + {offset}")
            ).otherwise(next_index)
        return next_index

    def join_figures(
        self,
        df: DataFrame,
        inputs: Mapping[str, Column],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Compute ``aggregates`` over ``inputs`` for each chunk of a split group, and join them to ``df``.

        There are at most two such chunks per boundary, which bounds the broadcast size.
        """
        source_df = self.source
        if self.keys:
            source_df = source_df.filter(
                f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, self.group_hashes))})"
            )
        source_df = source_df.filter(
            reduce(operator.or_, (value.isNotNull() for value in inputs.values()))
        )
        source_df = self.assign(source_df).select(
            *self.keys, _PIECE, *(value.alias(name) for name, value in inputs.items())
        )
        boundaries_df = self.source.sparkSession.tvf.posexplode(
            self.array["start"]["group"]
        )
        all_chunks_df = boundaries_df.selectExpr(
            *(f"col.{key}" for key in self.keys),
            f"explode(array(pos, pos + 1)) AS {_PIECE}",
        )
        per_chunk = union_by_name([source_df, all_chunks_df]).groupBy(
            *self.keys, _PIECE
        )
        per_chunk = per_chunk.agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return join_null_safe(df, F.broadcast(per_chunk), [*self.keys, _PIECE])


def _propagate_marker_history(boundaries: list[dict]) -> None:
    """Fill ``history_start`` in place for marker boundaries, from the previous boundary or else the group's start."""
    previous = None
    for boundary in boundaries:
        group = boundary["start"]["group"]
        if previous is None or previous["group"] != group:
            previous = {"group": group}
        previous = boundary.setdefault("history_start", previous)


def with_ranking(
    df: DataFrame,
    score: Column | str,
    tiebreaker: Column | str,
    output_col: str = "ranking",
) -> DataFrame:
    """Add a 1-based rank to a DataFrame of any size, by descending score (nulls last), then ascending tiebreaker."""
    sort_exprs = {
        "_unscored": column(score).isNull(),
        "_falling": -column(score),
        "_tiebreak": column(tiebreaker),
    }
    series = ChunkedSeries.of_result(df.withColumns(sort_exprs), [], list(sort_exprs))
    return (
        series.accumulate(**{output_col: running_sum(F.lit(1))})
        .to_frame()
        .drop(*sort_exprs)
    )
