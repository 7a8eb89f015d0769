"""Partition a corpus into contiguous shards, minimizing the largest shard's size without splitting any group.

Spark sorts the groups and sums their sizes. The minimum capacity is found by binary search with a greedy
feasibility check. The search only needs the group boundaries near its split points, so it first assumes that a split
can fall at any offset, fetches the boundaries around the proposed splits, and repeats until every split falls on a
group boundary. The amount fetched depends on the number of shards and the logarithm of the number of groups.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.expressions import text_digest
from millwright.llm.tables import (
    materialize_with_row_id,
    unused_column_name,
    with_offsets,
)
from millwright.session import get_parallelism
from millwright.workspace import materialize

# Per-document storage overhead: a 64-bit length header.
HEADER_BYTES = 8

# Number of boundaries fetched on each side of a split point.
PROBES = 128


class Boundary(NamedTuple):
    """The start of a group, as counts of preceding groups, bytes and rows. The final boundary has no group."""

    rank: int
    offset: int
    row: int
    group: Any


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard and the start boundary of each non-empty shard."""

    capacity: int
    starts: Sequence[Boundary]

    def shard_of(self, group: Column) -> Column:
        def search(low: int, high: int) -> Column:
            if high - low == 1:
                return F.lit(low)
            mid = (low + high) // 2
            return F.when(
                group >= F.lit(self.starts[mid].group), search(mid, high)
            ).otherwise(search(low, mid))

        return search(0, len(self.starts))


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the shard manifest: each row's ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Identical texts form a group. Groups are sorted by hash, giving a deterministic pseudorandom order. Slots are
    consecutive from 0, ordered by group and then by key. Digests are shuffled instead of texts, and numbering a
    very large group is spread across many tasks.

    Null text is treated as empty, null keys sort first in their group, and duplicate rows each get a slot. With fewer
    groups than shards, the trailing shards are empty. Empty input produces an empty manifest. Each text maps to one
    row regardless of its length. No other column is read or returned.
    """
    checksum = F.coalesce(F.crc32(column(text).cast("binary")), F.lit(0))
    rows = materialize_with_row_id(
        docs.select(
            column(key).alias("key"),
            text_digest(text).alias("group"),
            _stored_size(text).alias("size"),
            checksum.alias("text_crc32"),
        )
    )
    plan = plan_shards(rows, shards, F.col("group"), F.col("size"))
    manifest = with_offsets(rows, ["group", "key", "serial"], row=F.lit(1))
    manifest = manifest.withColumn("shard", plan.shard_of(F.col("group")))
    slot = F.col("row") - F.lit([start.row for start in plan.starts])[F.col("shard")]
    return manifest.select(
        F.col("key").alias(key), "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text"
) -> ShardPlan:
    """Write the documents to a new Parquet table partitioned by the same shards as :func:`assign_shards`.

    Each shard is written by multiple tasks. Reading its files in name order yields the rows in slot order. An existing
    ``shard`` column is replaced.
    """
    plan = plan_shards(docs, shards, text_digest(text), _stored_size(text))
    group = unused_column_name(docs)
    sharded = docs.withColumn(group, text_digest(text)).withColumn(
        "shard", plan.shard_of(F.col(group))
    )
    partitioned = sharded.repartitionByRange(
        get_parallelism(docs.sparkSession), group, column(key)
    )
    partitioned.sortWithinPartitions("shard", group, column(key)).drop(
        group
    ).write.partitionBy("shard").parquet(path)
    return plan


def plan_shards(
    rows: DataFrame, shards: int, group: Column, size: Column, probes: int = PROBES
) -> ShardPlan:
    """Partition the groups, in key order, into ``shards`` contiguous ranges with the minimum possible capacity.

    Sizes must be positive integers. Balanced splits are preferred among those that fit the capacity, so that one
    very large group does not leave other shards empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sums = materialize(
        rows.groupBy(group.alias("group")).agg(
            F.sum(size).alias("bytes"), F.count("*").alias("rows")
        )
    )
    end = Boundary(
        *(
            total or 0
            for total in sums.agg(F.count("*"), F.sum("bytes"), F.sum("rows")).first()
        ),
        None,
    )
    ranked = with_offsets(
        sums, ["group"], rank=F.lit(1), offset=F.col("bytes"), row=F.col("rows")
    )
    boundaries = materialize(ranked.select(*Boundary._fields))

    boundaries_by_rank = {0: Boundary(0, 0, 0, None), end.rank: end}
    while True:
        index = _BoundaryIndex(
            [boundaries_by_rank[rank] for rank in sorted(boundaries_by_rank)], shards
        )
        capacity = index.smallest_capacity()
        rank_ranges = index.ranks_to_fetch(capacity, probes)
        if not rank_ranges:
            return ShardPlan(capacity, index.even_starts(capacity))
        boundaries_by_rank |= {
            boundary.rank: boundary for boundary in _fetch(boundaries, rank_ranges)
        }


def _stored_size(text: str) -> Column:
    return (
        F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("bigint") + HEADER_BYTES
    )


def _fetch(
    boundaries: DataFrame, wanted: Sequence[tuple[int, int, int]]
) -> list[Boundary]:
    rank_ranges = F.explode(
        F.from_json(F.lit(json.dumps(wanted)), "array<array<bigint>>")
    ).alias("run")
    ranks = boundaries.sparkSession.range(0, 1, 1, 1).select(rank_ranges)
    ranks = ranks.select(
        F.explode(F.sequence(*(F.col("run")[i] for i in range(3)))).alias("rank")
    )
    return [
        Boundary(*row)
        for row in boundaries.join(F.broadcast(ranks), "rank", "left_semi").collect()
    ]


class _BoundaryIndex:
    """A sparse index of fetched boundaries. An interval spanning multiple groups is assumed splittable at any offset.

    This relaxation can only lower the capacity, so the minimum is optimal if all its greedy splits fall on boundaries.
    """

    def __init__(self, boundaries: Sequence[Boundary], shards: int) -> None:
        self.known, self.shards = boundaries, shards
        self.offsets = [boundary.offset for boundary in boundaries]

    def smallest_capacity(self) -> int:
        total = self.offsets[-1]
        return bisect_left(
            range(total),
            True,
            key=lambda capacity: self._greedy_cuts(capacity)[-1] == total,
        )

    def ranks_to_fetch(self, capacity: int, probes: int) -> list[tuple[int, int, int]]:
        """Return a ``(first rank, last rank, step)`` range around each interval with an unresolved greedy split."""
        splits = [
            (self._at_or_before(split), split) for split in self._greedy_cuts(capacity)
        ]
        rank_ranges = []
        for i, num_splits in Counter(
            i for i, split in splits if split != self.offsets[i]
        ).items():
            first = self.known[i].rank - probes
            last = self.known[i + 1].rank + probes
            rank_ranges.append(
                (first, last, max(1, (last - first) // (2 * probes * num_splits + 1)))
            )
        return rank_ranges

    def even_starts(self, capacity: int) -> list[Boundary]:
        """Choose each shard start closest to an even split while keeping all shards within ``capacity``."""
        last = len(self.known) - 1
        capped_offsets = self._progress()
        earliest_starts = [last]
        while len(earliest_starts) < self.shards:
            earliest_starts.append(
                bisect_left(self.offsets, self.offsets[earliest_starts[-1]] - capacity)
            )
        starts = [0]
        for remaining_shards in range(self.shards - 1, 0, -1):
            start = starts[-1]
            target = capped_offsets[start] + (
                capped_offsets[last] - capped_offsets[start]
            ) // (remaining_shards + 1)
            upper = bisect_left(capped_offsets, target)
            nearest = min(
                upper, max(upper - 1, 0), key=lambda i: abs(capped_offsets[i] - target)
            )
            split = max(
                min(nearest, last - remaining_shards),
                earliest_starts[remaining_shards],
                start + 1,
            )
            starts.append(
                min(split, self._at_or_before(self.offsets[start] + capacity))
            )
        return [self.known[0], *(self.known[i] for i in starts[1:] if i < last)]

    def _progress(self) -> list[int]:
        """Return cumulative offsets, capping any group that needs its own shard at the balanced shard size."""
        sizes = [end - start for start, end in pairwise(self.offsets)]

        def is_cap_too_large(cap: int) -> bool:
            return sum(min(size, cap) for size in sizes) < cap * self.shards

        cap = max(
            1, bisect_left(range(self.offsets[-1] + 1), True, key=is_cap_too_large) - 1
        )
        return list(accumulate((min(size, cap) for size in sizes), initial=0))

    def _greedy_cuts(self, capacity: int) -> list[int]:
        splits = [0]
        for _ in range(self.shards):
            i = self._at_or_before(splits[-1] + capacity)
            is_splittable = (
                i + 1 < len(self.known)
                and self.known[i + 1].rank - self.known[i].rank > 1
            )
            splits.append(splits[-1] + capacity if is_splittable else self.offsets[i])
        return splits

    def _at_or_before(self, offset: int) -> int:
        return bisect_right(self.offsets, offset) - 1
