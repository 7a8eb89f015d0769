"""Deduplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson, Aiken, 2003).

A window is the shortest run starting at a given line that meets the minimum run length. Its minimum line hash is
selected as a fingerprint, so every occurrence of the run is guaranteed a fingerprint on the same line. Occurrences
of repeated fingerprints are extended in both directions, and those that are still equal form a match group. Each is
compared only with the group's first occurrence, so very frequent lines do not cause a pairwise blowup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    expand_counts,
    offsets_to_row_indices,
)
from millwright.llm.expressions import (
    SPANS_SCHEMA,
    total_span_length,
    slices_outside_spans,
    span,
    text_digest,
    sanitize_text,
    merge_overlapping_spans,
)
from millwright.llm.tables import left_join_as_struct
from millwright.llm.texts import WHITE_SPACE, apply_sliced_udf, flat_bytes, split_words
from millwright.operators.lookups import LookupTable
from millwright.session import register_module_by_value
from millwright.workspace import materialize

register_module_by_value(__name__)

_LINES_SCHEMA = (
    "array<struct<no: int, hash: bigint, check: bigint, words: int, picked: boolean>>"
)


@dataclass(frozen=True)
class MinRunLength:
    """Minimum size of a removable run. A run qualifies once it reaches either the line count or the word count."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("A run needs at least one line and one word")


def remove_repeated_runs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least: MinRunLength = MinRunLength(),
) -> DataFrame:
    """Remove runs of lines that meet the minimum length and also start earlier in the same or another document.

    Rewrites ``text`` and adds ``removed_runs`` (the removed spans of zero-based line numbers) and ``n_removed_lines``
    (their total length). Lines are trimmed before comparison. Blank lines neither count toward nor interrupt a run,
    and are removed with any run that contains them. The first occurrence of each line is always retained.

    Documents are ordered by key (nulls last), then by text hash. Rows with the same key and text are treated as one
    document and get the same result. Texts with nothing to remove, including nulls, are returned unchanged, and a
    text with all lines removed becomes empty. Long texts are never truncated. Existing columns with the two output
    names are overwritten, and all others are preserved. Empty input produces empty output.
    """
    join_keys = {"key": column(key), "digest": text_digest(text)}
    lines = apply_sliced_udf(
        partial(_winnow_lines, least), _LINES_SCHEMA, sanitize_text(text)
    ).alias("lines")
    hashed_docs = materialize(
        docs.select(*(expr.alias(name) for name, expr in join_keys.items()), lines)
    )

    matches = materialize(
        _extend_matches(_shared_fingerprints(hashed_docs, least), least)
    )
    sort_key = F.struct(
        F.col("key").isNull().alias("keyless"), "key", "digest", F.col("run.start")
    )
    first_occurrences = matches.groupBy("hash", "check").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    first_occurrences = LookupTable.of(
        first_occurrences.filter(F.col("first") < F.col("last")).drop("last")
    )
    duplicates = first_occurrences.join(matches, ["hash", "check"]).filter(
        sort_key > F.col("first")
    )
    removals = (
        duplicates.groupBy(*join_keys)
        .agg(F.collect_set("run").alias("runs"))
        .withColumn("runs", merge_overlapping_spans(F.col("runs")))
    )

    joined, removal_col = left_join_as_struct(docs, removals, **join_keys)
    runs = F.coalesce(F.col(removal_col)["runs"], F.array().cast(SPANS_SCHEMA))
    remaining_text = F.array_join(
        F.flatten(slices_outside_spans(F.split(sanitize_text(text), "\n"), runs)), "\n"
    )
    rewritten = F.when(F.size(runs) > 0, remaining_text).otherwise(column(text))
    return joined.withColumns(
        {
            text: rewritten,
            "removed_runs": runs,
            "n_removed_lines": total_span_length(runs),
        }
    ).drop(removal_col)


def _shared_fingerprints(hashed_docs: DataFrame, least: MinRunLength) -> DataFrame:
    """Return each occurrence of a repeated fingerprint, with its context lines in ``around``."""

    def build_occurrence(line: Column, index: Column) -> Column:
        lines_before = F.least(index, F.lit(least.lines - 1))
        context = F.slice("lines", index - lines_before + 1, lines_before + least.lines)
        fields = (
            line["hash"].alias("fingerprint"),
            lines_before.alias("before"),
            context.alias("around"),
        )
        return F.when(line["picked"], F.struct(*fields))

    fingerprints = hashed_docs.select(
        F.explode(F.filter("lines", lambda line: line["picked"])["hash"]).alias(
            "fingerprint"
        )
    )
    shared = LookupTable.of(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    occurrences = hashed_docs.select(
        "key",
        "digest",
        F.inline(F.array_compact(F.transform("lines", build_occurrence))),
    )
    return shared.join(occurrences, ["fingerprint"])


def _extend_matches(occurrences: DataFrame, least: MinRunLength) -> DataFrame:
    """Extend each occurrence left and right into every qualifying run, and compute a 128-bit hash of each run.

    Extension can stop at ``least.lines`` lines because a longer match has more fingerprints with overlapping runs.
    """

    def extend_run(left: int, right: int) -> Column:
        in_bounds = (F.col("before") >= left) & (
            F.col("before") + right < F.size("around")
        )
        return F.when(
            in_bounds, F.slice("around", F.col("before") - left + 1, left + 1 + right)
        )

    extensions = [
        extend_run(left, right)
        for left in range(least.lines)
        for right in range(least.lines - left)
    ]
    runs = occurrences.select(
        "key", "digest", F.explode(F.array(*extensions)).alias("lines")
    )
    word_count = F.aggregate("lines.words", F.lit(0), lambda acc, x: acc + x)
    return runs.filter(
        (F.size("lines") == least.lines) | (word_count >= least.words)
    ).select(
        "key",
        "digest",
        F.xxhash64("lines.hash").alias("hash"),
        F.xxhash64("lines.check").alias("check"),
        span(F.col("lines.no")[0], F.element_at("lines.no", -1) + 1).alias("run"),
    )


def _winnow_lines(least: MinRunLength, texts: pa.Array) -> pa.ListArray:
    """Return the line number, 128-bit hash, word count and fingerprint flag of each non-blank line."""
    raw_lines = pc.split_pattern(texts, "\n")
    row_indices, line_numbers = expand_counts(
        pc.list_value_length(raw_lines).to_numpy()
    )
    word_counts = np.diff(split_words(raw_lines.flatten(), WHITE_SPACE).bounds)
    has_words = word_counts > 0
    data, byte_offsets = flat_bytes(
        pc.ascii_trim_whitespace(raw_lines.flatten().filter(has_words))
    )
    digests = b"".join(
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in pairwise(byte_offsets.tolist())
    )
    hashes, check_hashes = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    row_offsets = np.searchsorted(row_indices[has_words], np.arange(len(texts) + 1))
    lines = to_struct_array(
        no=line_numbers[has_words].astype(np.int32),
        hash=hashes,
        check=check_hashes,
        words=word_counts[has_words].astype(np.int32),
        picked=window_minima(hashes, word_counts[has_words], row_offsets, least),
    )
    return to_list_array(row_offsets, lines)


def window_minima(
    hashes: np.ndarray,
    word_counts: np.ndarray,
    row_offsets: np.ndarray,
    least: MinRunLength,
) -> np.ndarray:
    """Return a mask of the rightmost minimum hash in each window of lines that fits within a single text."""
    starts = np.arange(len(hashes))
    word_offsets = counts_to_offsets(word_counts)
    ends = np.minimum(
        starts + least.lines,
        np.searchsorted(word_offsets, word_offsets[:-1] + least.words),
    )
    in_bounds = ends <= row_offsets[offsets_to_row_indices(row_offsets) + 1]
    starts, ends = starts[in_bounds], ends[in_bounds]
    min_indices = starts
    for step in range(1, least.lines):
        candidates = np.minimum(starts + step, ends - 1)
        min_indices = np.where(
            hashes[candidates] <= hashes[min_indices], candidates, min_indices
        )
    return np.bincount(min_indices, minlength=len(hashes)) > 0
