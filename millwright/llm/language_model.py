"""Document scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

The output symbols are the frequent words, an end-of-text token, and one shared symbol for all rare words. The
distribution over rare words comes from exact corpus counts and is the same in every state. The vocabulary and its
emissions grow with the corpus, so they stay in a DataFrame. Each block of texts receives only the entries for its
words and returns their expected counts, via :mod:`millwright.llm.word_parcels`. Only start counts, transition counts
and totals are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millwright.functions.values import coalesce_zero
from millwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    splitmix64,
    offsets_to_row_indices,
)
from millwright.llm.expressions import sanitize_text
from millwright.llm.hmm import SEGMENT_LENGTH, HiddenMarkovModel, split_segments
from millwright.llm.tables import (
    RollingCheckpoint,
    unused_column_name,
    left_join_as_struct,
)
from millwright.llm.texts import release_unused_memory, string_hashes
from millwright.llm.word_parcels import (
    Block,
    encode_array_cells,
    encode_word_cells,
    decode_array_cells,
    decode_word_cells,
    assign_blocks,
    split_tokens_and_messages,
)
from millwright.operators.matrices import from_matrix
from millwright.session import get_parallelism, register_module_by_value
from millwright.workspace import materialize, store_and_observe, scratch

register_module_by_value(__name__)

# Pseudocount added to every word, including the single unknown word.
SMOOTHING = 0.1

# At initialization, each segment of SEED_TOKENS tokens gets a state based on which of the top SEED_WORDS it uses most.
SEED_TOKENS = 512
SEED_WORDS = 64

BUCKETS_PER_BLOCK = 4

# Block-local symbol ids. Frequent words, which have their own emissions, are numbered from FIRST_WORD.
RARE, END, FIRST_WORD = range(3)

# Counts that are not tied to a word are aggregated in this many buckets, which have negative ids.
_SHARED_BUCKETS = 256

# A route maps each word in a block's message to its row index in the bucket's ``values``, or -1 if the word is rare.
_ROUTED_BUCKET_SCHEMA = (
    "bucket bigint, values binary, routes array<struct<block: bigint, rows: binary>>"
)
_BUCKET_COUNTS_SCHEMA = f"{_ROUTED_BUCKET_SCHEMA}, words binary, counts binary, figures array<bigint>, commonest array<bigint>"
_MESSAGE_SCHEMA = "block bigint, bucket bigint, rows binary, values binary"
_RESPONSE_SCHEMA = "block bigint, bucket bigint, counts binary, values binary"
_SCORES_SCHEMA = """block bigint, place bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double,
    score double"""

# Maps a block's symbols, sequence offsets and per-word values to its expected counts and log10 likelihood.
ExpectationStep = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, float]
]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Words that occur at least ``min_count`` times get their own emission probabilities.

    Each iteration reads every text in full. Training stops after ``iterations``, or once the per-token log10 likelihood
    improves by less than ``tolerance``. ``block_bytes`` and ``stretch_tokens`` only control how work is partitioned.
    ``precision`` is the dtype used to store and shuffle expected word counts. All arithmetic uses float64.
    """

    states: int = 8
    iterations: int = 4
    tolerance: float = 1e-5
    min_count: int = 3
    seed: int = 42
    precision: str = "float32"
    block_bytes: int = 24 * 2**20
    stretch_tokens: int = SEGMENT_LENGTH

    def __post_init__(self) -> None:
        if min(self.states, self.min_count, self.block_bytes, self.stretch_tokens) < 1:
            raise ValueError("States, counts and sizes must be positive")

    @property
    def word_entry(self) -> np.dtype:
        """The dtype of one word's entry in a message: an expected count per state."""
        return np.dtype((self.precision, (self.states,)))


@dataclass(frozen=True)
class VocabularyStats:
    """Counts of training texts, distinct words and word tokens. The ``own_*`` fields cover frequent words only."""

    texts: int
    words: int
    tokens: int
    own_words: int
    own_tokens: int


@dataclass(frozen=True)
class CoreParameters:
    """The fixed-size model parameters. ``counts`` covers starts, transitions, and the rare-word and end symbols."""

    training: TrainingConfig
    vocabulary: VocabularyStats
    counts: np.ndarray
    state_totals: np.ndarray

    def with_words(self, emission_counts: np.ndarray) -> HiddenMarkovModel:
        """Build the HMM for the subset of words whose expected emission counts are given."""
        num_symbols = FIRST_WORD + self.vocabulary.own_words
        return HiddenMarkovModel.from_counts(
            np.vstack([self.counts, emission_counts]), self.state_totals, num_symbols
        )

    def expectation(
        self, symbols: np.ndarray, bounds: np.ndarray, emission_counts: np.ndarray
    ) -> tuple[np.ndarray, float]:
        return self.with_words(emission_counts).expected_counts(
            symbols, bounds, self.training.stretch_tokens
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    ``table`` has one row per word bucket. ``likelihoods`` holds the per-token log10 likelihood before each iteration.
    """

    core: CoreParameters
    table: DataFrame
    buckets: int
    likelihoods: tuple[float, ...]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        ``score`` is the model's exact log10 probability of the full text, regardless of length. ``base_score`` is a
        smoothed unigram baseline. A null or empty text consists of just the end token. Rows are scored independently
        and need no key. Existing columns with these names are overwritten, and all others are preserved.
        Empty input returns an empty DataFrame.
        """
        core = self.core
        temp_name = unused_column_name(docs)
        block_bytes = self.core.training.block_bytes
        temp_col = F.col(temp_name)
        with_blocks = docs.withColumn(
            temp_name, assign_blocks(sanitize_text(text), self.buckets, block_bytes)
        ).drop(text)
        stored_df, metrics = store_and_observe(
            materialize, with_blocks, blocks=F.count_if(temp_col["place"] == 0)
        )
        tokens, messages = split_tokens_and_messages(stored_df, temp_name)

        # When the input is much larger than the training set, salt the lookups and replicate buckets to spread load.
        num_replicas = max(1, metrics["blocks"] // self.buckets)
        requests = messages.select(
            "block",
            "bucket",
            "words",
            F.pmod("block", F.lit(num_replicas)).cast("int").alias("copy"),
        )
        replicas = self.table.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        group_by = partial(_repartition_and_group, metrics["blocks"])
        responses = group_by(requests, "bucket", "copy").cogroup(
            group_by(replicas, "bucket", "copy")
        )
        responses = responses.applyInArrow(
            lambda group, bucket: _lookup_word_values(core, group, bucket),
            _RESPONSE_SCHEMA,
        )
        scores = group_by(tokens, "block").cogroup(group_by(responses, "block"))
        scores = scores.applyInArrow(
            lambda block, group: _score_block(core, block, group), _SCORES_SCHEMA
        )

        keyed_df = stored_df.withColumn(
            temp_name,
            F.struct(
                temp_col["block"].alias("block"), temp_col["place"].alias("place")
            ),
        )
        joined_df, match_name = left_join_as_struct(
            keyed_df,
            materialize(scores),
            block=temp_col["block"],
            place=temp_col["place"],
        )
        return joined_df.withColumns(
            {name: F.col(match_name)[name] for name in scores.columns[2:]}
        ).drop(temp_name, match_name)

    def words(self) -> DataFrame:
        """Return each training ``word`` with its ``count`` and per-state ``emissions``. Rare words share emissions."""
        core = self.core

        def decode_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, _ = decode_array_cells(batch["counts"], np.int64)
                hmm = core.with_words(
                    decode_array_cells(batch["values"], core.training.word_entry)[0]
                )
                emissions = from_matrix(
                    hmm.emissions[_assign_symbols(counts >= core.training.min_count)]
                )
                words = decode_word_cells(batch["words"]).values
                yield pa.record_batch(
                    {"word": words, "count": counts, "emissions": emissions}
                )

        return self.table.mapInArrow(
            decode_buckets, "word binary, count bigint, emissions array<double>"
        )


def fit_language_model(
    docs: DataFrame, text: str = "text", training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on all tokens of all rows, including duplicate rows.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null text is treated as
    empty. Empty input produces a model with an empty vocabulary. If the iteration limit is reached before
    convergence, a warning reports the last likelihood gain.
    """
    num_texts, total_bytes = docs.agg(
        F.count(F.lit(1)), coalesce_zero(F.sum(F.octet_length(sanitize_text(text))))
    ).first()
    num_buckets = 1 + BUCKETS_PER_BLOCK * total_bytes // training.block_bytes
    group_by = partial(_repartition_and_group, 1 + total_bytes // training.block_bytes)
    with RollingCheckpoint(docs.sparkSession) as count_checkpoint, RollingCheckpoint(
        docs.sparkSession
    ) as pass_checkpoint:
        with scratch():
            with_blocks = docs.select(
                assign_blocks(
                    sanitize_text(text), num_buckets, training.block_bytes
                ).alias("placed")
            )
            tokens, messages = split_tokens_and_messages(
                materialize(with_blocks), "placed"
            )
            word_counts = group_by(messages, "bucket").applyInArrow(
                lambda group: _count_words(training, group), _BUCKET_COUNTS_SCHEMA
            )
            word_counts = count_checkpoint.store(word_counts)
            stats = word_counts.agg(
                *(coalesce_zero(F.sum(F.col("figures")[i])) for i in range(4))
            ).first()
            run_pass = partial(
                _run_corpus_pass, pass_checkpoint, group_by, tokens, training.word_entry
            )
            core, emission_counts, log_likelihoods = _baum_welch(
                run_pass, word_counts, VocabularyStats(num_texts, *stats), training
            )
        table = word_counts.select("bucket", "words", "counts").join(
            emission_counts.drop("routes").hint("merge"), "bucket"
        )
        return LanguageModel(core, materialize(table), num_buckets, log_likelihoods)


def _baum_welch(
    run_pass: Callable,
    word_counts: DataFrame,
    vocabulary: VocabularyStats,
    training: TrainingConfig,
) -> tuple[CoreParameters, DataFrame, tuple[float, ...]]:
    top_counts = (
        word_counts.select(F.explode("commonest").alias("count"))
        .orderBy(F.desc("count"))
        .take(SEED_WORDS)
    )
    init_step = partial(
        _seed_counts,
        training,
        np.array([row["count"] for row in top_counts], training.precision),
    )
    emission_counts, shared_stats = run_pass(
        word_counts, np.dtype((training.precision, (2,))), init_step
    )
    log_likelihoods, gain = [], math.inf
    while len(log_likelihoods) < training.iterations and gain >= training.tolerance:
        core = CoreParameters(training, vocabulary, shared_stats[:-2], shared_stats[-2])
        emission_counts, shared_stats = run_pass(
            emission_counts, training.word_entry, core.expectation
        )
        log_likelihoods.append(
            float(shared_stats[-1, 0]) / max(1, vocabulary.tokens + vocabulary.texts)
        )
        gain = (
            log_likelihoods[-1] - log_likelihoods[-2]
            if len(log_likelihoods) > 1
            else math.inf
        )
    if training.tolerance <= gain < math.inf:
        logging.getLogger(__name__).warning(
            "The last iteration still gained %.5f in log10 likelihood a token", gain
        )
    return (
        CoreParameters(training, vocabulary, shared_stats[:-2], shared_stats[-2]),
        emission_counts,
        tuple(log_likelihoods),
    )


def _run_corpus_pass(
    passes: RollingCheckpoint,
    grouped: Callable[..., GroupedData],
    tokens: DataFrame,
    counts: np.dtype,
    table: DataFrame,
    entry: np.dtype,
    expectation: ExpectationStep,
) -> tuple[DataFrame, np.ndarray]:
    """Scatter each word's ``entry`` from the table to the blocks, run the E-step and aggregate the resulting counts.

    Word counts stay distributed. The :class:`CoreParameters` counts, state totals and log likelihood are collected.
    """
    buckets = table.filter("bucket >= 0").select("bucket", "values", "routes")
    messages = buckets.mapInArrow(
        lambda batches: _scatter_to_blocks(entry, batches), _MESSAGE_SCHEMA
    )
    blocks = grouped(tokens, "block").cogroup(grouped(messages, "block"))
    partial_counts = blocks.applyInArrow(
        lambda block, group: _count_block(expectation, entry, block, group),
        _MESSAGE_SCHEMA,
    )
    total_counts = passes.store(
        grouped(partial_counts, "bucket").applyInArrow(
            lambda group: _sum_bucket_counts(counts, group), _ROUTED_BUCKET_SCHEMA
        )
    )
    shared_stats = [
        np.frombuffer(row["values"])
        for row in total_counts.filter("bucket < 0").select("values").collect()
    ]
    (num_states,) = counts.shape
    return total_counts, sum(
        shared_stats, np.zeros((num_states + FIRST_WORD + 3) * num_states)
    ).reshape(-1, num_states)


def _repartition_and_group(blocks: int, frame: DataFrame, *keys: str) -> GroupedData:
    return frame.repartition(
        max(blocks, get_parallelism(frame.sparkSession)), *keys
    ).groupBy(*keys)


def _count_words(training: TrainingConfig, messages: pa.Table) -> pa.Table:
    """Build a bucket's vocabulary. A frequent word's initial values are its count and hash, which seed training."""
    words = decode_word_cells(messages["words"])
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    counts = np.bincount(
        word_ids, decode_array_cells(messages["counts"], np.uint32)[0]
    ).astype(np.int64)
    is_frequent = counts >= training.min_count
    encoded_rows = encode_array_cells(
        np.where(is_frequent, np.cumsum(is_frequent) - 1, -1).astype(np.int32)[
            word_ids
        ],
        words.bounds,
    )
    hashes = string_hashes(encoded.dictionary.filter(is_frequent)) >> np.uint64(40)
    columns = {
        "words": encode_word_cells(encoded.dictionary),
        "counts": encode_array_cells(counts),
        "figures": [
            [len(counts), counts.sum(), is_frequent.sum(), counts[is_frequent].sum()]
        ],
        "commonest": [np.sort(counts[is_frequent])[-SEED_WORDS:]],
    }
    return pa.table(
        _build_routed_bucket(
            messages,
            encoded_rows,
            np.stack([counts[is_frequent], hashes], axis=1).astype(training.precision),
        )
        | columns
    )


def _build_routed_bucket(
    messages: pa.Table, encoded_rows: pa.BinaryArray, values: np.ndarray
) -> dict[str, pa.Array]:
    routes = to_list_array(
        np.array([0, len(encoded_rows)]),
        to_struct_array(block=messages["block"].combine_chunks(), rows=encoded_rows),
    )
    return {
        "bucket": messages["bucket"][:1],
        "values": encode_array_cells(values),
        "routes": routes,
    }


def _scatter_to_blocks(
    entry: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block_ids, encoded_rows = bucket["routes"].flatten().flatten()
        (rows, bounds), (values, _) = decode_array_cells(
            encoded_rows, np.int32
        ), decode_array_cells(bucket["values"], entry)
        payloads = encode_array_cells(
            values.take(rows[rows >= 0], axis=0), counts_to_offsets(rows >= 0)[bounds]
        )
        bucket_ids = pa.repeat(bucket["bucket"][0], len(block_ids))
        yield pa.record_batch(
            {
                "block": block_ids,
                "bucket": bucket_ids,
                "rows": encoded_rows,
                "values": payloads,
            }
        )


def _count_block(
    expectation: ExpectationStep, entry: np.dtype, tokens: pa.Table, messages: pa.Table
) -> pa.Table:
    """Return the block's messages with expected counts as their values, plus one for counts not tied to a word."""
    release_unused_memory()
    messages = messages.sort_by("bucket")
    block_id = tokens["block"][0].as_py()
    rows, bounds = decode_array_cells(messages["rows"], np.int32)
    values = decode_array_cells(messages["values"], entry)[0]
    messages = messages.drop_columns("values")
    counts, log_likelihood = expectation(
        *_build_sequences(Block.of(tokens), rows >= 0), values
    )
    num_states = counts.shape[1]
    core_counts, emission_counts = np.split(counts, [1 + num_states + FIRST_WORD])
    shared_stats = np.vstack(
        [
            core_counts,
            counts[1 + num_states :].sum(axis=0),
            np.full(num_states, log_likelihood),
        ]
    )
    shared_message = {
        "block": [block_id],
        "bucket": [-1 - block_id % _SHARED_BUCKETS],
        "rows": encode_array_cells(np.arange(len(shared_stats), dtype=np.int32)),
        "values": encode_array_cells(shared_stats),
    }
    word_messages = messages.append_column(
        "values",
        encode_array_cells(
            emission_counts.astype(entry.base), counts_to_offsets(rows >= 0)[bounds]
        ),
    )
    return pa.concat_tables(
        [word_messages, pa.table(shared_message, word_messages.schema)]
    )


def _sum_bucket_counts(entry: np.dtype, messages: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts. Counts not tied to a word are always float64."""
    entry = (
        entry if messages["bucket"][0].as_py() >= 0 else np.dtype((float, entry.shape))
    )
    (rows, _), (counts, _) = decode_array_cells(
        messages["rows"], np.int32
    ), decode_array_cells(messages["values"], entry)
    rows = rows[rows >= 0].astype(np.intp)
    sums = np.stack(
        [np.bincount(rows, column) for column in counts.T], axis=1, dtype=entry.base
    )
    return pa.table(
        _build_routed_bucket(messages, messages["rows"].combine_chunks(), sums)
    )


def _assign_symbols(is_frequent: np.ndarray) -> np.ndarray:
    return np.where(is_frequent, FIRST_WORD + np.cumsum(is_frequent) - 1, RARE).astype(
        np.int32
    )


def _build_sequences(
    block: Block, is_frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the block's texts as ``END``-terminated sequences. Return the symbols and sequence offsets."""
    return np.insert(
        _assign_symbols(is_frequent)[block.words], block.bounds[1:], END
    ), block.bounds + np.arange(len(block.bounds))


def _seed_counts(
    training: TrainingConfig,
    commonest: np.ndarray,
    symbols: np.ndarray,
    bounds: np.ndarray,
    words: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Compute initial counts that already separate languages and genres, saving several passes over the corpus.

    Every start, transition and emission stays possible. Noise breaks symmetry, since identically initialized states
    never diverge. Each word's noise is derived from its hash, so the sum is independent of block partitioning.
    """
    num_states, (cuts, _) = training.states, split_segments(bounds, SEED_TOKENS)
    ranks = np.append(
        [SEED_WORDS] * FIRST_WORD, np.searchsorted(-commonest, -words[:, 0])
    )
    segment_ids = offsets_to_row_indices(cuts)
    width = SEED_WORDS + 1
    rank_counts = np.bincount(
        segment_ids * width + ranks[symbols], minlength=(len(cuts) - 1) * width
    )
    segment_states = (
        rank_counts.reshape(-1, width)[:, :SEED_WORDS].argmax(axis=1) % num_states
    )
    emission_counts = np.bincount(
        segment_states[segment_ids] + symbols * np.int64(num_states),
        minlength=len(ranks) * num_states,
    ).reshape(-1, num_states)

    rng = np.random.default_rng(training.seed)
    hashes = np.append([RARE, END], words[:, 1]).astype(np.int64)
    noise = 0.2 + 1.6 * 2.0**-64 * splitmix64(
        hashes[:, None] + rng.integers(2**62, size=num_states)
    )
    transition_counts = np.vstack(
        [
            np.ones(num_states),
            rng.exponential(size=(num_states, num_states)) + np.eye(num_states),
        ]
    )
    smoothed_counts = noise * (
        emission_counts + 0.01 * emission_counts.mean(axis=1, keepdims=True)
    )
    return (
        np.vstack(
            [
                transition_counts
                * rng.uniform(0.2, 1.8, transition_counts.shape)
                * (len(bounds) - 1),
                smoothed_counts,
            ]
        ),
        0.0,
    )


def _lookup_word_values(
    core: CoreParameters, requests: pa.Table, bucket: pa.Table
) -> pa.Table:
    """Look up the training counts of each request's words, and the expected emission counts of the frequent ones."""
    requested_words = decode_word_cells(requests["words"])
    min_count = core.training.min_count
    counts = np.append(decode_array_cells(bucket["counts"], np.int64)[0], 0)
    word_ids = requested_words.ids_in(decode_word_cells(bucket["words"]).values)
    is_frequent, (values, _) = counts[word_ids] >= min_count, decode_array_cells(
        bucket["values"], core.training.word_entry
    )
    columns = {
        "counts": encode_array_cells(counts[word_ids], requested_words.bounds),
        "values": encode_array_cells(
            values[counts_to_offsets(counts >= min_count)[word_ids[is_frequent]]],
            counts_to_offsets(is_frequent)[requested_words.bounds],
        ),
    }
    return pa.table(
        {"block": requests["block"], "bucket": requests["bucket"]} | columns
    )


def _score_block(
    core: CoreParameters, tokens: pa.Table, responses: pa.Table
) -> pa.Table:
    release_unused_memory()
    responses = responses.sort_by("bucket")
    block = Block.of(tokens)
    vocab = core.vocabulary
    counts, _ = decode_array_cells(responses["counts"], np.int64)
    is_frequent = counts >= core.training.min_count
    text_ids = offsets_to_row_indices(block.bounds)
    n_tokens = np.diff(block.bounds) + 1

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values[block.words], len(n_tokens))

    hmm = core.with_words(
        decode_array_cells(responses["values"], core.training.word_entry)[0]
    )
    log_likelihoods = hmm.log10_likelihoods(
        *_build_sequences(block, is_frequent), core.training.stretch_tokens
    )
    smoothed_total = (
        vocab.tokens + vocab.texts + SMOOTHING * (vocab.words + (vocab.texts > 0) + 1)
    )
    smoothed_rare_total = (
        vocab.tokens
        - vocab.own_tokens
        + SMOOTHING * (vocab.words - vocab.own_words + 1)
    )
    scores = {
        "block": pa.repeat(tokens["block"][0], len(n_tokens)),
        "place": np.arange(len(n_tokens)),
        "n_tokens": n_tokens,
        "n_known": sum_by_text(counts > 0).astype(np.int64) + (vocab.texts > 0),
        "train_tokens": np.full(len(n_tokens), vocab.tokens + vocab.texts),
        "base_score": sum_by_text(np.log10((counts + SMOOTHING) / smoothed_total))
        + math.log10((vocab.texts + SMOOTHING) / smoothed_total),
        "score": log_likelihoods
        + sum_by_text(
            np.where(
                is_frequent, 0, np.log10((counts + SMOOTHING) / smoothed_rare_total)
            )
        ),
    }
    return pa.table(scores)
