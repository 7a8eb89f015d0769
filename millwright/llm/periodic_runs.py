"""Detect and collapse periodic runs: spans in which a sequence of words repeats consecutively.

A span has period q if words q positions apart are identical. Periods are grouped into power-of-two ranges (octaves):
1, 2 to 3, 4 to 7 and so on. For each octave, a text is exploded into overlapping tiles whose cores are contiguous
and short enough that any run in that octave covers at least one. Each tile is processed independently, using forward
and backward Z-functions from the boundary where its core starts (after Main and Lorentz, 1984). The resulting
fragments are shuffled by text and period and merged into runs, so one long text is searched by many tasks.

A tile can only be part of a run if the words at its boundary recur one period later. All other tiles are filtered
out before the shuffle, which eliminates almost all ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    factorize,
    expand_counts,
)
from millwright.llm.expressions import text_digest, sanitize_text
from millwright.llm.tables import left_join_as_struct
from millwright.llm.texts import (
    WHITE_SPACE,
    apply_sliced_udf,
    unflatten_bytes,
    map_slices,
    split_words,
)
from millwright.operators.frames import existing_columns
from millwright.session import register_module_by_value

register_module_by_value(__name__)

RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"

TEXT_BYTES = 2 * 2**20

# Number of words at a tile boundary that must recur to pass the prefilter, capped at the core length.
_SCREEN_WORDS = 3

_TILES_SCHEMA = (
    "digest binary, octave bigint, boundary bigint, lead bigint, words binary"
)
_FRAGMENTS_SCHEMA = "digest binary, period bigint, start bigint, end bigint"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum run length: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice")

    def core_words(self, octave: int) -> int:
        """Return the core length for periods in ``[octave, 2 * octave)``.

        Every word before a run's last period matches one period later. Any 2c - 1 in a row cover a core of length c.
        """
        min_matching_words = max(
            self.min_words - (2 * octave - 1), (self.min_repeats - 1) * octave
        )
        return (min_matching_words + 1) // 2


def find_periodic_runs(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    rule: RunThresholds = RunThresholds(),
) -> DataFrame:
    """Add ``runs``: each run's ``start``, ``length`` and smallest ``period`` in words, sorted by start, then period.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. Each run satisfies ``rule`` and is
    maximal, meaning no adjacent word extends it. Runs with different periods may overlap or be nested.

    Null and empty texts have no runs. Text and period lengths are unbounded. Identical texts are searched once;
    ``key`` is only used to spread their rows across tasks, and may be missing, null or non-unique. An existing ``runs``
    column is overwritten, and all others are preserved. Empty input gives empty output. The input is read repeatedly.
    """
    texts = docs.select(
        text_digest(text).alias("digest"), sanitize_text(text).alias("text")
    )
    tiles = map_slices(
        texts, partial(_build_tiles, rule), _TILES_SCHEMA, "text", TEXT_BYTES
    )
    distinct_tiles = tiles.dropDuplicates(["digest", "octave", "boundary"])
    runs = _merge_fragments(
        map_slices(
            distinct_tiles, partial(_find_fragments, rule), _FRAGMENTS_SCHEMA, "words"
        ),
        rule,
    )
    sorted_runs = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))),
        lambda run: F.struct(
            *(run[name].alias(name) for name in ("start", "length", "period"))
        ),
    )
    runs_by_digest = runs.groupBy("digest").agg(sorted_runs.alias("runs"))
    joined, match_col = left_join_as_struct(
        docs,
        runs_by_digest,
        *map(column, existing_columns(docs, [key])),
        digest=text_digest(text),
    )
    return joined.withColumn(
        "runs", F.coalesce(F.col(match_col)["runs"], F.array().cast(RUNS_SCHEMA))
    ).drop(match_col)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs") -> DataFrame:
    """Add ``collapsed``: the text with each run's words after its first period removed, joined by single spaces.

    ``runs`` names the column produced by :func:`find_periodic_runs`. Null text produces an empty string. An existing
    ``collapsed`` column is overwritten.
    """
    return docs.withColumn(
        "collapsed",
        apply_sliced_udf(
            _collapse_texts,
            "string",
            sanitize_text(text),
            column(runs),
            limit=TEXT_BYTES,
        ),
    )


def _build_tiles(
    rule: RunThresholds, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield candidate tiles, each spanning from ``lead`` words before ``boundary`` to one period past the next core."""
    words = split_words(texts["text"], WHITE_SPACE)
    word_ids = factorize(words.values)
    word_counts = np.diff(words.bounds)
    octaves = [
        2**power
        for power in range(int(word_counts.max() // rule.min_repeats).bit_length())
    ]
    hashes = _ngram_hashes(
        word_ids,
        min([_SCREEN_WORDS, *map(rule.core_words, octaves)]),
        padding=word_counts.max(),
    )
    for octave in octaves:
        core_length = rule.core_words(octave)
        long_enough = word_counts >= max(rule.min_words, rule.min_repeats * octave)
        row_indices, core_indices = expand_counts(
            np.where(long_enough, (word_counts - octave) // core_length, 0)
        )
        core_starts = words.bounds[row_indices] + core_indices * core_length
        shifted_hashes = np.lib.stride_tricks.sliding_window_view(hashes, octave)[
            core_starts + octave
        ]
        is_candidate = (shifted_hashes == hashes[core_starts, None]).any(axis=1)
        row_indices = row_indices[is_candidate]
        boundaries = core_indices[is_candidate] * core_length
        starts = np.maximum(boundaries - core_length, 0)
        ends = np.minimum(
            boundaries + 2 * (core_length + octave), word_counts[row_indices]
        )
        tile_indices, positions = expand_counts(ends - starts)
        tile_words = word_ids[
            (words.bounds[row_indices] + starts)[tile_indices] + positions
        ].astype("<i4")
        yield pa.record_batch(
            {
                "digest": texts["digest"].take(row_indices),
                "octave": np.full(len(row_indices), octave),
                "boundary": boundaries,
                "lead": boundaries - starts,
                "words": unflatten_bytes(
                    tile_words.tobytes(), 4 * counts_to_offsets(ends - starts)
                ),
            }
        )


def _ngram_hashes(word_ids: np.ndarray, width: int, padding: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position, including ``padding`` positions past the end."""
    padded = np.pad(word_ids.astype(np.uint32), (0, padding + width))
    hashes = np.zeros(len(word_ids) + padding, np.uint32)
    for offset in range(width):
        hashes = hashes * np.uint32(0x9E3779B1) + padded[offset : offset + len(hashes)]
    return hashes


def _find_fragments(
    rule: RunThresholds, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield half-open spans in which every word equals the word one ``period`` later."""
    columns = (
        tiles[name].to_pylist() for name in ("octave", "boundary", "lead", "words")
    )
    fragments = [
        (tile_index, period, boundary - backward_length, boundary + forward_length)
        for tile_index, (octave, boundary, lead, words) in enumerate(zip(*columns))
        for period, backward_length, forward_length in _find_periods(
            np.frombuffer(words, "<i4").tolist(), lead, octave, rule.core_words(octave)
        )
    ]
    tile_indices, periods, starts, ends = np.array(fragments, np.int64).reshape(-1, 4).T
    yield pa.record_batch(
        {
            "digest": tiles["digest"].take(tile_indices),
            "period": periods,
            "start": starts,
            "end": ends,
        }
    )


def _find_periods(
    words: list[int], boundary: int, octave: int, core_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the octave's primitive periods covering the core, with match lengths before and after the boundary."""
    forward_z = z_function(words[boundary:], 2 * octave)
    periods, min_period = [], 1
    for period in range(octave, len(forward_z)):
        if forward_z[period] >= core_length:
            while min_period + forward_z[min_period] < period:
                min_period += 1
            # Skip repeating units that are themselves repetitions, since those runs belong to a shorter period.
            if min_period == period or period % min_period:
                periods.append(period)
    if periods:
        reversed_prefix = words[:boundary][::-1]
        max_period = periods[-1]
        backward_z = z_function(
            [*reversed_prefix, -1, *words[: boundary + max_period][::-1]],
            boundary + 2 + max_period - periods[0],
        )
        for period in periods:
            yield period, (
                backward_z[boundary + 1 + max_period - period] if boundary else 0
            ), forward_z[period]


def z_function(items: Sequence[int], num_shifts: int) -> list[int]:
    """Return the longest common prefix length between ``items`` and each of its first ``num_shifts`` suffixes."""
    size = len(items)
    z_values = [size] * min(num_shifts, size)
    left = 0
    right = 0
    for i in range(1, len(z_values)):
        length = min(right - i, z_values[i - left]) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        z_values[i] = length
        if i + length > right:
            left, right = i, i + length
    return z_values


def _merge_fragments(fragments: DataFrame, rule: RunThresholds) -> DataFrame:
    """Merge overlapping or adjacent fragments into runs. A mismatch always separates two runs with the same period."""
    window = Window.partitionBy("digest", "period").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(window))
    length = F.max("end") - F.min("start") + F.col("period")
    runs = with_run_ids.groupBy("digest", "period", "run").agg(
        F.min("start").alias("start"), length.alias("length")
    )
    return runs.filter(
        F.col("length")
        >= F.greatest(F.lit(rule.min_words), F.col("period") * rule.min_repeats)
    )


def _collapse_texts(texts: pa.Array, runs: pa.ListArray) -> pa.StringArray:
    words = split_words(texts, WHITE_SPACE)
    flat_runs = runs.flatten()
    starts, lengths, periods = (
        flat_runs.field(name).to_numpy() for name in ("start", "length", "period")
    )
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(text_offsets + starts + offset, minlength=len(words.values) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    return pc.binary_join(
        to_list_array(
            counts_to_offsets(keep_mask)[words.bounds], words.values.filter(keep_mask)
        ),
        b" ",
    ).cast(pa.string())
