"""Find record boundaries in large text files whose records may span multiple lines.

Spark can only split a file at a separator. Whether a separator ends a record depends on all preceding quotes and
brackets, so the files are scanned in two passes. The first pass computes each split's end state for both possible
initial states: inside and outside quotes. A prefix scan over these per-split summaries then resolves each split's
actual initial state. The second pass extracts the records within each split, and only the fragments at split
boundaries are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.frames import create_small_df
from millwright.session import register_module_by_value
from millwright.workspace import materialize

register_module_by_value(__name__)

# Identifies an input split by (file path hash, starting byte offset).
Split = tuple[int, int]

_SUMMARY_SCHEMA = """
    file bigint, start bigint, opening string, quoted array<boolean>, change array<bigint>, lowest array<bigint>"""
_FRAGMENT_SCHEMA = "file bigint, start bigint, place bigint, text string, closes boolean, depth_before int, depth_after int"

_PREFIX_BYTES = 4096
_NO_BRACKET = 2**40

# Matches a line that starts a record and ends inside quotes. A quote only opens a field as its first character.
_OPEN_QUOTE_PATTERN = r'(?s)^(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*$'


class Scan(NamedTuple):
    """The quote state and relative nesting depth after each piece, and the depth before each opening bracket."""

    quoted: np.ndarray
    depth: np.ndarray
    opened_at: np.ndarray


@dataclass(frozen=True)
class Syntax:
    """The separator that splits a file into pieces, and the function that scans them from an initial quote state."""

    separator: str
    scan: Callable[[pa.BinaryArray, bool], Scan]


def _scan_csv(lines: pa.BinaryArray, quoted: bool) -> Scan:
    """Compute the quote state after each line. A line resets the state to a fixed value, keeps it, or toggles it."""
    open_from_unquoted, open_from_quoted = (
        pc.match_substring_regex(variant, _OPEN_QUOTE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for variant in (lines, pc.binary_join_element_wise(b'"', lines, b""))
    )
    is_reset = np.append(True, open_from_unquoted == open_from_quoted)
    toggles = np.append(quoted, open_from_unquoted)
    toggle_counts = np.cumsum(toggles)
    last_reset = np.maximum.accumulate(is_reset * np.arange(len(toggles)))
    states = (toggle_counts - (toggle_counts - toggles)[last_reset]) % 2 == 1
    return Scan(states[1:], np.zeros(len(lines), np.int64), np.zeros(0, np.int64))


def _scan_json(pieces: pa.BinaryArray, quoted: bool) -> Scan:
    text = _joined(pieces, [0, len(pieces)], ",")[0].as_py()
    codes = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    end_offsets = np.cumsum(pc.binary_length(pieces).to_numpy() + 1)
    # Square brackets and braces differ by one bit, so setting it maps both to braces.
    quotes = np.flatnonzero(codes == ord('"'))
    normalized = codes | 0x20
    brackets = np.flatnonzero((normalized == ord("{")) | (normalized == ord("}")))
    brackets = brackets[quotes.searchsorted(brackets) % 2 == quoted]
    is_opening = normalized[brackets] == ord("{")
    depths = np.append(0, np.cumsum(np.where(is_opening, 1, -1)))
    return Scan(
        quotes.searchsorted(end_offsets) % 2 != quoted,
        depths[brackets.searchsorted(end_offsets)],
        depths[:-1][is_opening],
    )


CSV = Syntax("\n", _scan_csv)
JSON = Syntax(",", _scan_json)


@dataclass(frozen=True)
class ScannedFiles:
    """Text files and the initial parser state of each split.

    The states are held on the driver, where Spark already lists the same number of splits to plan a scan.
    """

    syntax: Syntax
    pieces: DataFrame
    entries: Mapping[Split, tuple[bool, int]]
    # The leading characters of each non-empty file.
    openings: Sequence[str]
    # Whether each file's first bracket is closed by its last, as in a single JSON document.
    are_single_values: bool

    @classmethod
    def of(cls, spark: SparkSession, path: str, syntax: Syntax) -> ScannedFiles:
        pieces_df = spark.read.text(path, lineSep=syntax.separator).selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS start",
            "binary(value) AS piece",
        )
        summaries = sorted(
            pieces_df.mapInArrow(
                partial(_summarise_splits, syntax), _SUMMARY_SCHEMA
            ).collect()
        )
        initial_states = {}
        prefixes = []
        are_single_values = True
        for file, splits in groupby(summaries, itemgetter("file")):
            quoted, depth = False, 0
            for split in splits:
                initial_states[file, split.start] = quoted, depth
                prefixes += [split.opening] if split.start == 0 else []
                are_single_values &= depth + split.lowest[quoted] > 0
                quoted, depth = split.quoted[quoted], depth + split.change[quoted]
            are_single_values &= (quoted, depth) == (False, 0)
        return cls(syntax, pieces_df, initial_states, prefixes, are_single_values)

    def records(self, max_depth: int = 0) -> DataFrame:
        """Split the files at unquoted separators nested at most ``max_depth`` deep, materializing the text.

        Each record has its ``text``, ``file``, zero-based ``record_no`` within the file, and the nesting depths
        ``depth_before`` and ``depth_after``.
        """
        extract_fragments = partial(
            _extract_fragments, self.syntax, self.entries, max_depth
        )
        fragments_df = materialize(
            self.pieces.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
        )
        record_offsets = []
        record_counts = sorted(
            fragments_df.groupBy("file", "start").agg(F.count_if("closes")).collect()
        )
        for _, splits in groupby(record_counts, itemgetter("file")):
            total = 0
            for file, start, count in splits:
                record_offsets.append((file, start, total))
                total += count
        record_offsets = create_small_df(
            self.pieces.sparkSession,
            record_offsets,
            "file bigint, start bigint, earlier bigint",
        )
        numbered_df = fragments_df.join(F.broadcast(record_offsets), ["file", "start"])
        numbered_df = numbered_df.withColumn(
            "record_no", F.col("earlier") + F.col("place")
        )
        is_complete = (F.col("place") > 0) & F.col("closes")
        reassembled = numbered_df.filter(~is_complete).groupBy("file", "record_no")
        reassembled = reassembled.agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("start", "text")))["text"],
                self.syntax.separator,
            ),
            F.min_by("depth_before", "start"),
            F.max_by("depth_after", "start"),
        )
        complete_df = numbered_df.filter(is_complete).select(
            "file", "record_no", "text", "depth_before", "depth_after"
        )
        return complete_df.union(reassembled)


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.BinaryArray]]]:
    def iter_chunks() -> Iterator[tuple[Split, pa.BinaryArray]]:
        for batch in batches:
            files = batch["file"].to_numpy()
            starts = batch["start"].to_numpy()
            boundaries = 1 + np.flatnonzero(
                (files[1:] != files[:-1]) | (starts[1:] != starts[:-1])
            )
            for start_idx, end_idx in pairwise([0, *boundaries, len(batch)]):
                yield (int(files[start_idx]), int(starts[start_idx])), batch["piece"][
                    start_idx:end_idx
                ]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarise_splits(
    syntax: Syntax, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise each split for both initial quote states.

    A summary contains the final quote state, the net change in depth, and the minimum depth at which a bracket opens.
    """
    for (file, start), chunks in _group_by_split(batches):
        quoted = [False, True]
        depth_delta = [0, 0]
        min_depth = [_NO_BRACKET, _NO_BRACKET]
        prefix = None
        for pieces in chunks:
            is_file_start = start == 0 and prefix is None
            prefix = (
                pieces[0].as_py()[:_PREFIX_BYTES].decode(errors="replace")
                if is_file_start
                else prefix
            )
            for state in (0, 1):
                scan = syntax.scan(pieces, quoted[state])
                opening_depths = scan.opened_at[is_file_start:]
                min_depth[state] = min(
                    min_depth[state],
                    depth_delta[state] + int(opening_depths.min(initial=_NO_BRACKET)),
                )
                quoted[state], depth_delta[state] = bool(scan.quoted[-1]), depth_delta[
                    state
                ] + int(scan.depth[-1])
        summary = {"quoted": [quoted], "change": [depth_delta], "lowest": [min_depth]}
        yield pa.record_batch(
            {"file": [file], "start": [start], "opening": [prefix or ""]} | summary
        )


def _extract_fragments(
    syntax: Syntax,
    entries: Mapping[Split, tuple[bool, int]],
    max_depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's record fragments. The first may start in an earlier split, and the last may be unterminated."""

    def build_batch(
        split: Split,
        start_idx: int,
        texts: pa.BinaryArray,
        depths: np.ndarray,
        ends_record: bool,
    ) -> pa.RecordBatch:
        count = len(texts)
        depths = depths.astype(np.int32)
        key_cols = {"file": np.full(count, split[0]), "start": np.full(count, split[1])}
        data_cols = {
            "place": start_idx + np.arange(count),
            "text": texts.view(pa.string()),
        }
        boundary_cols = {
            "closes": np.full(count, ends_record),
            "depth_before": depths[:-1],
            "depth_after": depths[1:],
        }
        return pa.record_batch(key_cols | data_cols | boundary_cols)

    for split, chunks in _group_by_split(batches):
        (quoted, depth), buffer, record_idx = entries[split], [], 0
        record_depth = depth
        for pieces in chunks:
            scan = syntax.scan(pieces, quoted)
            depths = depth + scan.depth
            if len(record_ends := np.flatnonzero(~scan.quoted & (depths <= max_depth))):
                offsets = np.append(0, sum(map(len, buffer)) + record_ends + 1)
                texts = _joined(
                    pa.concat_arrays([*buffer, pieces]), offsets, syntax.separator
                )
                yield build_batch(
                    split,
                    record_idx,
                    texts,
                    np.append(record_depth, depths[record_ends]),
                    ends_record=True,
                )
                buffer = []
                pieces = pieces[record_ends[-1] + 1 :]
                record_idx = record_idx + len(record_ends)
                record_depth = depths[record_ends[-1]]
            buffer.append(pieces)
            quoted, depth = scan.quoted[-1], depths[-1]
        if len(remainder := pa.concat_arrays(buffer)):
            texts = _joined(remainder, [0, len(remainder)], syntax.separator)
            yield build_batch(
                split,
                record_idx,
                texts,
                np.array([record_depth, depth]),
                ends_record=False,
            )


def _joined(
    pieces: pa.BinaryArray, offsets: Sequence[int], separator: str
) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces),
        separator.encode(),
    )
