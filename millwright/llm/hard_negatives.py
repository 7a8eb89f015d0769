"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Every anchor is scored against every row, in tiles that pair one anchor block with one row block. Each pair is encoded
as a sort key of (anchor, descending score, id), and a secondary-sort shuffle delivers each anchor's pairs in that
order. A streaming iterator then opens a score window at each positive and emits the top negatives within it. Only the
open windows are held in memory, never all of an anchor's pairs.

Shuffling all pairs would far exceed the input size, so a first pass finds the positive scores that define the windows.
Each tile then emits only its local top-k pairs per window. These include the global top-k, so the result is exact.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millwright.functions.values import column, is_finite
from millwright.llm.arrays import factorize, expand_counts
from millwright.llm.texts import unflatten_bytes
from millwright.session import get_parallelism, register_module_by_value
from millwright.workspace import materialize, store_and_observe

register_module_by_value(__name__)

TRIPLETS_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint,
    negative_score bigint"""

MAX_SCORE = 2**63 - 1

# Anchor id, negated score, is_negative flag and row id. Integers are offset to be unsigned, so keys sort as bytes.
# Positives sort first on equal scores, since a window's upper bound may equal its positive's score.
_SORT_KEY_FORMAT = ">QQ?Q"
_SIGN_OFFSET = 2**63

# Limits the number of scores that a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 2**20

# The inner product of two integer vectors is exact in float64 if neither norm exceeds this value.
_MAX_EXACT_NORM = 2.0**26


@dataclass(frozen=True)
class MiningConfig:
    """Settings to mine up to ``negatives`` rows for each of the top ``positives``, in a percentage range of its score.

    Components are quantized to ``floor(scale * x)``, so scores are integers and independent of summation order.
    ``block_rows`` is the approximate limit on both anchors and rows per tile. It does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("The percentages must rise, and lie between 0 and 100")
        if min(self.positives, self.negatives, self.block_rows) < 1:
            raise ValueError(
                "The numbers of positives, negatives and rows of a block must be at least 1"
            )

    def window(
        self, positive_score: int | np.ndarray
    ) -> tuple[int | np.ndarray, int | np.ndarray]:
        """Return the inclusive score bounds for a negative. Divides by 100 before multiplying to avoid overflow."""
        quotient = np.sign(positive_score) * (abs(positive_score) // 100)
        remainder = positive_score - 100 * quotient
        min_score = (
            quotient * self.min_percent + (remainder * self.min_percent + 99) // 100
        )
        return (
            min_score,
            quotient * self.max_percent + remainder * self.max_percent // 100,
        )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return one row per (anchor, positive, hard negative), with both scores and the negative's 1-based ``rank``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending key. An
    anchor's positives are the top other rows with the same label. Each positive's negatives are the top rows with a
    different label in the score window from :class:`MiningConfig`. A positive scoring below zero has an empty window.

    Rows with a null key, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by integer key, keeping the smallest by label and vector. Shorter vectors are zero-padded. Components and scores
    are clipped to plus or minus ``MAX_SCORE``. Empty input returns no rows, and no other column is read or returned.
    """
    spark = rows.sparkSession
    points, metrics = store_and_observe(
        materialize,
        _select_valid_rows(rows, is_anchor, key, vector, label),
        rows=F.count("*"),
        anchors=F.count_if("is_anchor"),
    )
    tiles = _TileLayout(
        points,
        *(
            max(1, math.ceil(metrics[side] / mining.block_rows))
            for side in ("anchors", "rows")
        ),
    )
    anchors = points.filter("is_anchor")

    positive_scores = tiles.apply(
        anchors, partial(_best_positive_scores, mining), "id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    top_scores = positive_scores.withColumn("place", rank).filter(
        F.col("place") <= mining.positives
    )
    with_windows = anchors.join(
        top_scores.groupBy("id").agg(F.collect_list("score").alias("openings")), "id"
    )

    keys = tiles.apply(with_windows, partial(_candidate_keys, mining), "key binary")
    pairs = keys.rdd.map(lambda row: (bytes(row.key), None))
    sorted_pairs = pairs.repartitionAndSortWithinPartitions(tiles.tasks, _anchor_hash)
    return spark.createDataFrame(
        sorted_pairs.keys().mapPartitions(partial(_generate_triplets, mining)),
        TRIPLETS_SCHEMA,
    )


def _select_valid_rows(
    rows: DataFrame, is_anchor: Column, key: str, vector: str, label: str
) -> DataFrame:
    point = F.struct(
        column(label).cast("string").alias("label"),
        column(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    keyed_df = rows.select(column(key).cast("bigint").alias("id"), point.alias("point"))
    valid_df = keyed_df.filter(
        F.isnotnull("id")
        & F.isnotnull("point.label")
        & F.forall("point.vector", is_finite)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min("point").alias("point"))
        .select("id", "point.*")
    )


@dataclass(frozen=True)
class _TileLayout:
    """Partitions anchors and rows into blocks by id hash, so a dominant label or vector does not cause skew."""

    points: DataFrame
    anchor_blocks: int
    row_blocks: int

    @property
    def tasks(self) -> int:
        return max(get_parallelism(self.points.sparkSession), self.row_blocks)

    def apply(
        self,
        anchors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to every combination of an anchor block and a block of ``points``."""

        def hash_block_id(num_blocks: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

        def explode_block_ids(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def group_by_tile(
            df: DataFrame, anchor_block: Column, row_block: Column
        ) -> GroupedData:
            tiled_df = df.select(
                "*", anchor_block.alias("anchor_block"), row_block.alias("row_block")
            )
            return tiled_df.repartition(
                self.tasks, "anchor_block", "row_block"
            ).groupBy("anchor_block", "row_block")

        anchor_groups = group_by_tile(
            anchors,
            hash_block_id(self.anchor_blocks),
            explode_block_ids(self.row_blocks),
        )
        # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
        row_groups = group_by_tile(
            self.points.toDF(*self.points.columns),
            explode_block_ids(self.anchor_blocks),
            hash_block_id(self.row_blocks),
        )
        return anchor_groups.cogroup(row_groups).applyInArrow(func, schema)


def _best_positive_scores(
    mining: MiningConfig, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    results = [np.empty((2, 0), np.int64)]
    for batch, _, scores, is_positive, _ in _score_batches(anchors, rows, mining.scale):
        anchor_idx, row_idx = _top_k_indices(scores, is_positive, mining.positives)
        results.append(
            np.stack([batch["id"].to_numpy()[anchor_idx], scores[anchor_idx, row_idx]])
        )
    return pa.table(list(np.hstack(results)), ["id", "score"])


def _candidate_keys(
    mining: MiningConfig, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return sort keys for the tile's candidate positives and its top negatives in each score window."""
    key_chunks = []
    for batch, row_ids, scores, is_positive, is_negative in _score_batches(
        anchors, rows, mining.scale
    ):
        top_scores = _pad_lists(
            batch["openings"], mining.positives, fill=np.int64(-MAX_SCORE)
        )
        is_candidate = np.zeros(scores.shape, bool)
        is_candidate[
            _top_k_indices(
                scores,
                is_positive & (scores >= top_scores.min(axis=1)[:, None]),
                mining.positives,
            )
        ] = True
        for positive_score in top_scores.T:
            min_score, max_score = mining.window(positive_score[:, None])
            is_candidate[
                _top_k_indices(
                    scores,
                    is_negative & (min_score <= scores) & (scores <= max_score),
                    mining.negatives,
                )
            ] = True
        anchor_idx, row_idx = pairs = np.nonzero(is_candidate)
        key_chunks.append(
            _packed(
                batch["id"].to_numpy()[anchor_idx],
                scores[pairs],
                is_negative[pairs],
                row_ids[row_idx],
            )
        )
    keys = b"".join(key_chunks)
    return pa.table(
        {
            "key": unflatten_bytes(
                keys, np.arange(0, len(keys) + 1, struct.calcsize(_SORT_KEY_FORMAT))
            )
        }
    )


def _score_batches(
    anchors: pa.Table, rows: pa.Table, scale: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch of anchors with the sorted row ids, the score matrix, and the positive and negative masks."""
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("id")
    combined = pa.concat_tables(
        [side.select(["label", "vector"]) for side in (rows, anchors)],
        promote_options="default",
    )
    width = pc.max(pc.list_value_length(combined["vector"])).as_py()
    limit = float(MAX_SCORE)
    vectors = np.floor(
        scale * _pad_lists(combined["vector"], width, fill=0.0).clip(-limit, limit)
    ).clip(-limit, limit)
    labels = factorize(combined["label"].combine_chunks())
    row_ids = rows["id"].to_numpy()
    num_rows = len(rows)
    batch_size = math.ceil(_MAX_SCORES_PER_BATCH / num_rows)
    for start in range(0, len(anchors), batch_size):
        batch = anchors[start : start + batch_size]
        batch_slice = slice(num_rows + start, num_rows + start + batch_size)
        is_negative = labels[batch_slice, None] != labels[:num_rows]
        is_positive = ~is_negative & (batch["id"].to_numpy()[:, None] != row_ids)
        yield batch, row_ids, _inner_products(
            vectors[batch_slice], vectors[:num_rows]
        ), is_positive, is_negative


def _pad_lists(
    lists: pa.ChunkedArray, width: int, fill: float | np.int64
) -> np.ndarray:
    matrix = np.full((len(lists), width), fill)
    matrix[expand_counts(pc.list_value_length(lists).to_numpy())] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, using Python ints when a norm is too large for float64."""

    def exact_matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = (
            np.frompyfunc(int, 1, 1)(side).clip(-MAX_SCORE, MAX_SCORE)
            for side in (a, b)
        )
        return (a @ b.T).clip(-MAX_SCORE, MAX_SCORE)

    large_left, large_right = (
        np.einsum("ij,ij->i", side, side) > _MAX_EXACT_NORM**2 for side in (left, right)
    )
    if not large_left.any() and not large_right.any():
        return (left @ right.T).astype(np.int64)
    products = ((left * ~large_left[:, None]) @ (right.T * ~large_right)).astype(
        np.int64
    )
    products[large_left], products[:, large_right] = exact_matmul(
        left[large_left], right
    ), exact_matmul(left, right[large_right])
    return products


def _top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores where ``mask`` is true. Ties go to the lowest column index."""
    remaining = np.where(mask, scores, -MAX_SCORE - 1)
    row_idx = np.arange(len(scores))
    indices = []
    for _ in range(k):
        col_idx = remaining.argmax(axis=1)
        indices.append(
            np.stack([row_idx, col_idx])[:, remaining[row_idx, col_idx] >= -MAX_SCORE]
        )
        remaining[row_idx, col_idx] = -MAX_SCORE - 1
    return tuple(np.hstack(indices))


def _packed(
    anchors: np.ndarray, scores: np.ndarray, is_negative: np.ndarray, ids: np.ndarray
) -> bytes:
    anchors, negated_scores, ids = (
        values.astype(np.uint64) + np.uint64(_SIGN_OFFSET)
        for values in (anchors, -scores, ids)
    )
    return np.rec.fromarrays(
        [anchors, negated_scores, is_negative, ids], dtype=">u8, >u8, ?, >u8"
    ).tobytes()


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:8])


@dataclass
class _OpenWindow:
    positive: int
    score: int
    least: int
    greatest: int
    emitted: int = 0


def _generate_triplets(
    mining: MiningConfig, keys: Iterable[bytes]
) -> Iterator[tuple[int, ...]]:
    """Yield triplets in a single pass over sorted keys. A positive always precedes the negatives in its window."""
    for anchor, pairs in groupby(
        (struct.unpack(_SORT_KEY_FORMAT, key) for key in keys), itemgetter(0)
    ):
        windows = []
        for _, negated_score, is_negative, row_id in pairs:
            score = _SIGN_OFFSET - negated_score
            row_id = row_id - _SIGN_OFFSET
            if not is_negative:
                if len(windows) < mining.positives:
                    windows.append(_OpenWindow(row_id, score, *mining.window(score)))
                continue
            for window in windows:
                if (
                    window.emitted < mining.negatives
                    and window.least <= score <= window.greatest
                ):
                    window.emitted += 1
                    yield anchor - _SIGN_OFFSET, window.positive, window.emitted, row_id, window.score, score
