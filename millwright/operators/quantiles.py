"""Exact quantiles computed without collecting a whole column on a single node.

Spark's built-in exact ``percentile`` collects all distinct values in a single buffer. This module computes
global quantiles by iteratively refining histograms, which shuffles only bin counts. Grouped quantiles use
cumulative counts over the distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql_text import number, quoted
from millwright.functions.values import finite
from millwright.operators.series import ChunkedSeries, running_sum

# The initial histogram uses log-scale bins, so the value range need not be known in advance.
_BINS_PER_LOG_UNIT = 256
_LOWEST_LOG = -746
# Each refinement pass splits a range into this many bins, until it has few enough rows to collect its distinct values.
ZOOM_BINS = 8192
LISTABLE_ROWS = 32768


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert a decimal to an exact fraction, avoiding floating-point error so that 0.6 of 5 rows is exactly 3."""
    return Fraction(str(share))


@dataclass(frozen=True)
class ValueRange:
    """An inclusive range of column values, ``low`` to ``high``, with its row count and the target ``ranks`` in it."""

    name: str
    low: float
    high: float
    rows: int
    rows_below: int
    ranks: tuple[int, ...]


@dataclass
class RankSelection:
    """A column's non-null count and, for each target rank, the run of equal values that contains it."""

    count: int = 0
    runs: dict[int, ValueRange] = field(default_factory=dict)

    def value(self, rank: int) -> float:
        return self.runs[rank].low


def select_ranks(
    frame: DataFrame,
    get_ranks: Callable[[int], Iterable[int]],
    initial_bin_width: float | None = None,
) -> dict[str, RankSelection]:
    """For every column with ``n`` non-null values, find the values at the 0-based ranks ``get_ranks(n)``.

    Columns must be all finite doubles or all bigints. Millions of rows take two passes; a trillion take four.
    Set ``initial_bin_width`` for evenly distributed values, such as timestamps, where linear bins work better
    than the default log-scale bins.
    """
    names = frame.columns
    selections = {name: RankSelection() for name in names}
    ranges = []
    for index, bins in _collect_histograms(
        frame,
        [(name, _initial_bin_sql(quoted(name), initial_bin_width)) for name in names],
    ):
        count = selections[names[index]].count = int(bins["rows"].sum())
        ranges += _find_rank_ranges(
            names[index], bins, 0, sorted(set(get_ranks(count)))
        )
    while ranges:
        for value_range in ranges:
            selections[value_range.name].runs.update(
                dict.fromkeys(value_range.ranks, value_range)
            )
        unresolved, ranges = [
            value_range for value_range in ranges if value_range.low < value_range.high
        ], []
        for index, bins in _collect_histograms(
            frame,
            [
                (value_range.name, _refined_bin_sql(value_range))
                for value_range in unresolved
            ],
        ):
            ranges += _find_rank_ranges(
                unresolved[index].name,
                bins,
                unresolved[index].rows_below,
                unresolved[index].ranks,
            )
    return selections


def _initial_bin_sql(value: str, width: float | None) -> str:
    if width is not None:
        return f"floor({value} / {number(width)})"
    return f"if({value} = 0, 0, sign({value}) * ceil((ln(abs({value})) - {_LOWEST_LOG}) * {_BINS_PER_LOG_UNIT}))"


def _refined_bin_sql(value_range: ValueRange) -> str:
    value = quoted(value_range.name)
    low, high = (
        number(edge) if isinstance(edge, float) else f"{edge}L"
        for edge in (value_range.low, value_range.high)
    )
    bin_sql = (
        value
        if value_range.rows <= LISTABLE_ROWS
        else f"floor(({value} - {low}) / ({high} - {low}) * {ZOOM_BINS})"
    )
    return f"if({value} >= {low} AND {value} <= {high}, {bin_sql}, null)"


def _collect_histograms(
    frame: DataFrame, bin_specs: Sequence[tuple[str, str]]
) -> Iterator[tuple[int, pd.DataFrame]]:
    """Collect the non-empty bins for each (column, bin expression) pair in a single pass, in ascending order."""
    if not bin_specs:
        return
    bins_sql = ", ".join(expression for _, expression in bin_specs)
    when_clauses = " ".join(
        f"WHEN {index} THEN {quoted(name)}" for index, (name, _) in enumerate(bin_specs)
    )
    bin_counts = (
        frame.selectExpr("*", f"posexplode(array({bins_sql})) AS (_histogram, _bin)")
        .where("_bin IS NOT NULL")
        .selectExpr(
            "_histogram", "_bin", f"CASE _histogram {when_clauses} END AS value"
        )
        .groupBy("_histogram", "_bin")
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    yield from bin_counts.toArrow().to_pandas().sort_values("low").groupby("_histogram")


def _find_rank_ranges(
    name: str, bins: pd.DataFrame, rows_below: int, ranks: Sequence[int]
) -> list[ValueRange]:
    """Return the value ranges of the bins that contain the given ranks."""
    row_counts, low, high = (bins[stat].to_numpy() for stat in ("rows", "low", "high"))
    end_ranks = rows_below + np.cumsum(row_counts)
    ranks_by_bin = {}
    for rank in ranks:
        ranks_by_bin.setdefault(
            np.searchsorted(end_ranks, rank, side="right"), []
        ).append(rank)
    return [
        ValueRange(
            name,
            low[i].item(),
            high[i].item(),
            int(row_counts[i]),
            int(end_ranks[i] - row_counts[i]),
            tuple(bin_ranks),
        )
        for i, bin_ranks in ranks_by_bin.items()
    ]


def quantiles(
    frame: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float] | None]:
    """Return exact, linearly interpolated quantiles of each column's finite values, or None if it has none."""

    def get_positions(count: int) -> list[Fraction]:
        return [(count - 1) * as_fraction(probability) for probability in probabilities]

    def get_ranks(count: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(selection: RankSelection, position: Fraction) -> float:
        lower = selection.value(math.floor(position))
        upper = selection.value(math.ceil(position))
        return lower + (upper - lower) * float(position % 1)

    selections = select_ranks(
        frame.select([finite(name).cast("double").alias(name) for name in names]),
        get_ranks,
    )
    return {
        name: (
            [
                interpolate(selection, position)
                for position in get_positions(selection.count)
            ]
            if selection.count
            else None
        )
        for name, selection in selections.items()
    }


def medians(frame: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    return {
        name: values[0] if values else None
        for name, values in quantiles(frame, names, [0.5]).items()
    }


def is_in_bottom_k(
    frame: DataFrame, order: Sequence[Column], get_k: Callable[[int], int]
) -> Column:
    """Return a predicate matching exactly the first ``get_k(n)`` of ``n`` rows by ``order``, without sorting.

    The ``order`` expressions must be numeric and non-null, and together must uniquely identify each row.
    """
    sort_key, *tiebreakers = order

    def get_cutoff_ranks(row_count: int) -> list[int]:
        return [get_k(row_count)] if get_k(row_count) < row_count else []

    selection = select_ranks(frame.select(sort_key.alias("leading")), get_cutoff_ranks)[
        "leading"
    ]
    if not selection.runs:
        return F.lit(True)
    [(rank, run)] = selection.runs.items()
    is_below = sort_key < run.low
    is_tied = sort_key == run.low
    if rank == run.rows_below or not tiebreakers:
        return is_below
    return is_below | (
        is_tied
        & is_in_bottom_k(
            frame.where(is_tied), tiebreakers, lambda _: rank - run.rows_below
        )
    )


def quantile_from_counts(
    share: float, value: Column, cumulative_count: Column, total: Column
) -> Column:
    """Build an aggregate expression for a quantile from distinct values, cumulative counts and the group total."""
    share = as_fraction(share)
    scaled_position = (total - 1) * share.numerator
    rank = F.call_function("div", scaled_position, F.lit(share.denominator))
    lower = F.min(F.when((total > 0) & (cumulative_count > rank), value))
    upper = F.coalesce(F.min(F.when(cumulative_count > rank + 1, value)), lower)
    return lower + (upper - lower) * (
        F.max(scaled_position % share.denominator) / share.denominator
    )


def grouped_quantiles(
    frame: DataFrame, keys: Sequence[str], name: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute an exact ``quantiles`` array per group over the finite values of ``name``, omitting groups with none."""
    counts = (
        frame.select(*keys, finite(name).alias("value"))
        .dropna(subset="value")
        .groupBy(*keys, "value")
        .count()
    )
    cumulative_counts = ChunkedSeries.of_result(counts, keys, ["value"]).accumulate(
        so_far=running_sum("count"), total=running_sum("count", "all")
    )
    quantile_aggs = (
        quantile_from_counts(p, F.col("value"), F.col("so_far"), F.col("total"))
        for p in probabilities
    )
    return (
        cumulative_counts.to_frame()
        .groupBy(*keys)
        .agg(F.array(*quantile_aggs).alias("quantiles"))
    )
