"""Aggregation passes over a cached copy of the training data, shared by any number of fits.

A learner is written as a generator. It yields an :class:`Aggregation`, such as "sum the gradients by bin", and is sent
the result over all rows. Each Spark job batches the pending aggregations of all learners, so a grid search over many
hyperparameters and folds needs barely more scans than a single fit. Only aggregates leave the executors.

The data is stored as an RDD of NumPy blocks. A fit can take thousands of passes, and planning a DataFrame query for
each would double their cost.
"""

from __future__ import annotations

import math
import operator
import pickle
import zlib
from abc import abstractmethod
from collections import deque
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from copy import copy
from functools import partial, reduce
from types import SimpleNamespace
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.examples import GROUP, Examples
from millwright.operators.matrices import to_matrix
from millwright.schemas import LABEL
from millwright.session import register_module_by_value
from millwright.sources.storage import remove_folder
from millwright.workspace import get_shared_folder

register_module_by_value(__name__)

# Approximate maximum number of feature values per block.
BLOCK_VALUES = 2**20
# Approximate maximum number of values a task returns per pass. Remaining aggregations wait for the next pass.
PASS_VALUES = 2**21
# Maximum number of partial results merged by a single task or by the driver.
FAN_IN = 16
# Maximum total number of values merged on the driver. ``PASS_VALUES`` applies if there are only two partial results.
DRIVER_VALUES = 2**14

# Holds the per-row arrays ``ids``, ``labels`` and ``groups``, and ``columns`` with one such array per feature.
Block = SimpleNamespace


class Aggregation(NamedTuple):
    """A per-block computation, the maximum number of values it returns, and a function to merge partial results.

    ``finish`` reduces the merged result to what the learner needs, so that large results are not sent to the driver.
    """

    compute: Callable[[Block], Any]
    size: int
    merge: Callable[[Any, Any], Any] = operator.add
    finish: Callable[[Any], Any] | None = None


Result = TypeVar("Result")
Search = Generator[Aggregation, Any, Result]


class Subset(NamedTuple):
    """Metadata for a training subset: its groups, class counts and number of features."""

    groups: tuple[int, ...] | None
    counts: tuple[int, int]
    width: int

    @classmethod
    def of(cls, examples: Examples) -> Subset:
        return cls(
            examples.groups,
            (examples.counts[0], examples.counts[1]),
            len(examples.features),
        )


class Blocks(AbstractContextManager):
    """A collection of blocks with at least one row in total. Exiting the context releases its resources."""

    passes = 0

    @abstractmethod
    def ask(self, *questions: Aggregation) -> list[Any]:
        """Compute the aggregations over all rows in a single pass."""

    @abstractmethod
    def derive(self, transform: Callable[[Block], Block]) -> Blocks:
        """Return a new collection with ``transform`` applied to each block."""

    @abstractmethod
    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to every block before the next pass."""

    def converse(self, learner: Callable[[Blocks], Result]) -> Result:
        """Run an iterative learner that only queries the blocks, and return its result."""
        return learner(self)

    def run(self, searches: Iterable[Search[Result]]) -> list[Result]:
        """Run all searches, batching their aggregations into shared passes, and return their results in order."""
        searches, results, pending = list(searches), {}, deque()

        def advance(no: int, aggregate: Any) -> None:
            try:
                pending.append((no, searches[no].send(aggregate)))
            except StopIteration as stop:
                results[no] = stop.value

        for index in range(len(searches)):
            advance(index, None)
        while pending:
            batch_size = np.count_nonzero(
                np.cumsum([agg.size for _, agg in pending]) <= PASS_VALUES
            )
            search_indices, aggregations = zip(
                *(pending.popleft() for _ in range(max(1, batch_size)))
            )
            self.passes += 1
            for index, aggregate in zip(search_indices, self.ask(*aggregations)):
                advance(index, aggregate)
        return [results[index] for index in range(len(searches))]


class CachedBlocks(Blocks):
    """Blocks cached on the executors. Each pass is a Spark job.

    Blocks that do not fit in memory spill to disk, or are re-read from the source table for ``in_place`` examples.
    """

    # Maximum number of updates Spark has to recompute after losing an executor.
    checkpoint_interval = 10

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ) -> None:
        self._spark = spark
        self._blocks = blocks.persist(storage_level)
        self._partitions = blocks.getNumPartitions()
        self._changes = 0
        self._outdated: list[RDD] = []
        self._checkpointed: list[RDD] = []

    @classmethod
    def of(cls, examples: Examples) -> CachedBlocks:
        def serialize_block(block: Block) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"block": [pickle.dumps(block)]})

        serialized_df = map_blocks(examples, serialize_block, "block binary")
        storage_level = (
            StorageLevel.MEMORY_ONLY
            if examples.in_place
            else StorageLevel.MEMORY_AND_DISK
        )
        return cls(
            serialized_df.sparkSession,
            serialized_df.rdd.map(lambda row: pickle.loads(row.block)),
            storage_level,
        )

    def __exit__(self, *_: object) -> None:
        self._outdated.append(self._blocks)
        self._release(kept_checkpoints=0)

    def ask(self, *questions: Aggregation) -> list[Any]:
        partials = self._blocks.mapPartitions(partial(_aggregate_partition, questions))
        num_tasks = self._partitions
        reducers = [agg._replace(compute=None) for agg in questions]
        size = sum(agg.size for agg in questions)
        while num_tasks > FAN_IN or (
            num_tasks > 1
            and num_tasks * size > (PASS_VALUES if num_tasks == 2 else DRIVER_VALUES)
        ):
            num_tasks = math.ceil(num_tasks / FAN_IN)
            shuffled = partials.mapPartitionsWithIndex(_tag_with_index).partitionBy(
                num_tasks, lambda no: no // FAN_IN
            )
            partials = shuffled.mapPartitions(partial(_merge_in_order, reducers))
        if num_tasks == 1:
            [merged] = _collect_results(
                partials.map(partial(_finalize_results, reducers))
            )
        else:
            merged = _finalize_results(
                reducers,
                reduce(partial(_merge_partials, reducers), _collect_results(partials)),
            )
        if num_tasks < self._partitions:
            partials.cleanShuffleDependencies()
        self._release(kept_checkpoints=1)
        return merged

    def derive(self, transform: Callable[[Block], Block]) -> CachedBlocks:
        return type(self)(self._spark, self._blocks.map(transform))

    def update(self, transform: Callable[[Block], Block]) -> None:
        self._outdated.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        self._changes += 1
        if self._changes % self.checkpoint_interval == 0:
            get_shared_folder(self._spark)
            self._blocks.checkpoint()
            self._checkpointed.append(self._blocks)

    def converse(self, learner: Callable[[Blocks], Result]) -> Result:
        """Run the learner. A single partition (up to 1 MB of examples) needs no merge, so all passes share one job."""
        if self._partitions > 1:
            return learner(self)
        return self._blocks.mapPartitions(
            lambda blocks: [learner(ResidentBlocks(blocks))]
        ).collect()[0]

    def _release(self, kept_checkpoints: int) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()
        while len(self._checkpointed) > kept_checkpoints:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                remove_folder(self._spark, checkpoint_dir)


class ResidentBlocks(Blocks):
    """The blocks of a single partition, held in memory within its task."""

    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = list(blocks)

    def __exit__(self, *_: object) -> None:
        self._blocks = []

    def ask(self, *questions: Aggregation) -> list[Any]:
        return _finalize_results(
            questions, _aggregate_partition(questions, self._blocks)[0]
        )

    def derive(self, transform: Callable[[Block], Block]) -> ResidentBlocks:
        return type(self)(transform(copy(block)) for block in self._blocks)

    def update(self, transform: Callable[[Block], Block]) -> None:
        self._blocks = list(map(transform, self._blocks))


def map_blocks(
    examples: Examples, func: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of examples and return the output as a DataFrame with the given schema."""
    rows_per_block = BLOCK_VALUES // max(8, len(examples.features))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if len(buffer) * len(buffer[0]) >= rows_per_block:
                yield from func(_build_block(buffer))
                buffer = []
        if buffer:
            yield from func(_build_block(buffer))

    group_col = F.col(GROUP) if GROUP in examples.rows.columns else F.lit(0)
    return examples.rows.select(
        "id", LABEL, group_col.alias(GROUP), "vector"
    ).mapInArrow(process_partition, schema)


def group_row_indices(block: Block, groups: Sequence[int] | None) -> np.ndarray:
    """Return the indices of the rows in ``groups``, or of all rows if it is None."""
    return (
        np.arange(len(block.ids))
        if groups is None
        else np.flatnonzero(np.isin(block.groups, groups))
    )


def hash_integers(*keys: np.ndarray | int) -> np.ndarray:
    """Compute a deterministic 64-bit hash of the given integers using the SplitMix64 output function."""
    hashes = np.zeros(1, np.uint64)
    for key in keys:
        hashes = hashes + (
            np.atleast_1d(key).astype(np.uint64) + np.uint64(1)
        ) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Return pseudorandom values in [0, 1) that are deterministic per row across tasks and retries."""
    return (hash_integers(*keys) >> np.uint64(11)) / 2.0**53


def _build_block(batches: Sequence[pa.RecordBatch]) -> Block:
    *metadata_arrays, vectors = pa.concat_batches(batches).columns
    ids, labels, groups = (array.to_numpy() for array in metadata_arrays)
    # Adding zero normalises -0.0 to 0.0, so that equal values have the same bit pattern.
    columns = np.ascontiguousarray(to_matrix(vectors).T) + 0.0
    return Block(ids=ids, labels=labels.astype(np.int8), groups=groups, columns=columns)


def _aggregate_partition(
    questions: Sequence[Aggregation], blocks: Iterable[Block]
) -> list[list]:
    """Return a partition's merged results as a single-element list, or an empty list for an empty partition."""
    partials = ([agg.compute(block) for agg in questions] for block in blocks)
    first = next(partials, None)
    return (
        []
        if first is None
        else [reduce(partial(_merge_partials, questions), partials, first)]
    )


def _merge_partials(
    questions: Sequence[Aggregation], some: Sequence, others: Sequence
) -> list:
    return [agg.merge(left, right) for agg, left, right in zip(questions, some, others)]


def _tag_with_index(no: int, answers: Iterable[list]) -> list[tuple[int, list]]:
    return [(no, result) for result in answers]


def _merge_in_order(
    questions: Sequence[Aggregation], numbered: Iterable[tuple[int, list]]
) -> list[list]:
    """Merge partial results in partition order, so that floating-point rounding is independent of arrival order."""
    partials = [result for _, result in sorted(numbered, key=operator.itemgetter(0))]
    return [reduce(partial(_merge_partials, questions), partials)] if partials else []


def _finalize_results(questions: Sequence[Aggregation], answers: Sequence) -> list:
    return [
        agg.finish(result) if agg.finish else result
        for agg, result in zip(questions, answers)
    ]


def _collect_results(answers: RDD) -> list[list]:
    compressed = answers.map(
        lambda result: zlib.compress(pickle.dumps(result), 1)
    ).collect()
    return [pickle.loads(zlib.decompress(payload)) for payload in compressed]
