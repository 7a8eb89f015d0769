"""Column expressions for text, arrays and spans, using only built-in functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.values import column

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def sanitize_text(col: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(col).cast("string")), F.lit(""))


def text_digest(col: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of the full text."""
    return F.unhex(F.substring(F.sha2(sanitize_text(col), 256), 1, 32))


def span(start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per inner lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running totals of the first 0, 1, ... n values. ``combine`` must be associative with identity 0.

    Appending copies the array, so long arrays are scanned in about sqrt(n) blocks.
    """
    zero = F.lit(0).cast("bigint")

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.greatest(F.sqrt(F.size(items)).cast("int"), F.lit(32))
        return F.transform(
            F.sequence(F.lit(0), F.size(items), block_size),
            lambda i: F.slice(items, i + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = scan(
            F.transform(
                blocks,
                lambda block: F.aggregate(block, zero, lambda acc, x: combine(acc, x)),
            ),
            zero,
        )
        block_scans = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, F.size(block)),
        )
        return F.concat(
            F.array(zero), F.flatten(F.slice(block_scans, 1, F.size(blocks)))
        )

    return let(let(values, split_into_blocks), scan_blocks)


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort half-open spans and merge those that overlap."""

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        boundaries = F.transform(
            sorted_spans, lambda s, i: F.when(s["start"] >= max_ends[i], i)
        )
        return let(
            F.filter(boundaries, lambda i: i.isNotNull()),
            lambda group_starts: F.transform(
                group_starts,
                lambda i, group_idx: span(
                    sorted_spans[i]["start"],
                    max_ends[
                        F.coalesce(
                            F.get(group_starts, group_idx + 1), F.size(sorted_spans)
                        )
                    ],
                ),
            ),
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        merged = let(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_groups(sorted_spans, max_ends),
        )
        return F.when(F.size(sorted_spans) > 1, merged).otherwise(sorted_spans)

    return let(
        F.sort_array(F.transform(spans, lambda s: span(s["start"], s["end"]))),
        merge_sorted,
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array slices before, between and after index spans from :func:`merge_overlapping_spans`."""

    def slice_gaps(array: Column, excluded: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), excluded["end"])
        ends = F.concat(excluded["start"], F.array(F.size(array)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                array, (start + 1).cast("int"), (end - start).cast("int")
            ),
        )

    return let(
        items, lambda array: let(spans, lambda excluded: slice_gaps(array, excluded))
    )
