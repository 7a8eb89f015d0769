"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are pre-tokenized into words with the split pattern, in blocks of a few megabytes. Each block is
   dictionary-encoded into its distinct words and a dictionary index for every position.
2. The words are hash-partitioned into buckets. Each bucket encodes a word on first occurrence and joins the cached
   token ids to every block that requests it.
3. The token ids are shuffled back, joined to their block, and reassembled in position order.

A word is shuffled once per block regardless of its frequency, so frequent words in a block add no skew.
All words from one block to one bucket are sent as a single compressed message (the ``parcel`` column).

Decoding mirrors this. Each block's distinct token ids are exploded and joined to a lookup table of token bytes, which
are then reassembled in position order. The table is only vocabulary-sized, so it is broadcast to avoid a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millwright.functions.values import column
from millwright.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    expand_counts,
    splitmix64,
)
from millwright.llm.expressions import sanitize_text
from millwright.llm.packing import pack_varints, unpack
from millwright.llm.pieces import character_kinds, pretokenize
from millwright.llm.ranks import RankedTokens
from millwright.llm.texts import (
    iter_batch_slices,
    unflatten_bytes,
    flat_bytes,
    map_slices,
    release_unused_memory,
)
from millwright.session import get_parallelism, register_module_by_value
from millwright.workspace import store_and_count, materialize

register_module_by_value(__name__)

BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_TASK = 4

# Sample one in this many hash values to estimate the number of distinct words in the corpus.
_HASH_SAMPLING = 256

# Bytes of compressed messages that a bucket unpacks at a time.
_MESSAGE_BYTES = 2 * 2**20

# Exploded ids are buffered and flushed at this size. Writing output while input is still arriving fills the worker's
# socket buffers in both directions, which hangs permanently on some kernels.
_BUFFER_BYTES = 64 * 2**20

_BLOCK_SCHEMA = "positions binary, words binary, sampled array<bigint>"
_REQUEST_SCHEMA = "bucket int, block bigint, parcel binary"
_RESPONSE_SCHEMA = "block bigint, parcel binary"


@dataclass(frozen=True)
class WordShuffleConfig:
    """Tuning options for the word shuffle. None of them affect the result.

    Larger blocks shuffle fewer words, but use about twenty times their size in memory. ``bucket_words`` is the
    approximate maximum number of distinct words cached per task. Positions are materialized to shared storage while
    the words are encoded. With ``reread`` they are recomputed by a second scan instead, which cuts disk usage by a
    quarter. This requires a materialized input: the job fails if the two scans differ.
    """

    block_bytes: int = BLOCK_BYTES
    bucket_words: int = 2**19
    reread: bool = False


def encode_corpus(
    docs: DataFrame,
    vocabulary: RankedTokens,
    text: str = "text",
    shuffle: WordShuffleConfig = WordShuffleConfig(),
) -> DataFrame:
    """Replace the text column with ``token_ids``, matching tiktoken with the GPT-2 split pattern and no special tokens.

    Null or empty text yields no tokens, invalid UTF-8 is treated as U+FFFD, and texts are never truncated.
    No key is required, and duplicate rows are preserved. An existing ``token_ids`` column is replaced; all other
    columns are carried through the shuffle. Empty input gives empty output.
    """
    passthrough_cols = docs.drop(text, "token_ids").columns
    blocks_df = _encode_block_words(
        docs.select(_pack_columns(passthrough_cols), sanitize_text(text).alias("text")),
        vocabulary,
        shuffle,
    )
    schema = StructType.fromDDL("token_ids array<int>").add(
        "row", blocks_df.schema["rows"].dataType.elementType
    )
    return blocks_df.mapInArrow(_reassemble, schema).select(
        *_unpack_columns(passthrough_cols), "token_ids"
    )


def decode_corpus(
    docs: DataFrame, vocabulary: RankedTokens, ids: str = "token_ids"
) -> DataFrame:
    """Replace the token id column with its ``decoded`` bytes, which are not necessarily valid UTF-8.

    Null ids, unknown ids and null arrays decode to empty bytes. No key is required. An existing ``decoded`` column is
    replaced, and all others are preserved. Empty input gives empty output.
    """
    passthrough_cols = docs.drop(ids, "decoded").columns
    ids_df = docs.select(
        _pack_columns(passthrough_cols),
        F.coalesce(column(ids).try_cast("array<int>"), F.array()).alias("token_ids"),
    )
    return _decode_token_ids(
        ids_df, iter, ids_df.schema["row"].dataType, vocabulary
    ).select(*_unpack_columns(passthrough_cols), "decoded")


def round_trip_corpus(
    docs: DataFrame,
    vocabulary: RankedTokens,
    text: str = "text",
    shuffle: WordShuffleConfig = WordShuffleConfig(),
) -> DataFrame:
    """Fuse :func:`encode_corpus` and :func:`decode_corpus`, keeping the ids and using one fewer Python worker per task."""
    passthrough_cols = docs.drop(text, "token_ids", "decoded").columns
    blocks_df = _encode_block_words(
        docs.select(_pack_columns(passthrough_cols), sanitize_text(text).alias("text")),
        vocabulary,
        shuffle,
    )
    decoded_df = _decode_token_ids(
        blocks_df,
        _reassemble,
        blocks_df.schema["rows"].dataType.elementType,
        vocabulary,
    )
    return decoded_df.select(*_unpack_columns(passthrough_cols), "token_ids", "decoded")


def token_table(spark: SparkSession, vocabulary: RankedTokens) -> DataFrame:
    """Return a lookup table from ``token_id`` to ``bytes``."""
    return spark.createDataFrame(
        pa.table({"token_id": vocabulary.ranks, "bytes": vocabulary.tokens})
    )


def _encode_block_words(
    texts_df: DataFrame, vocabulary: RankedTokens, shuffle: WordShuffleConfig
) -> DataFrame:
    """Return each block's ``rows`` and ``positions``, with the token ids of its words in ``parcels``."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "rows", ArrayType(texts_df.schema["row"].dataType)
    )
    exploded_df = map_slices(
        texts_df,
        partial(_explode_block, character_kinds()),
        schema,
        "text",
        shuffle.block_bytes,
    )
    exploded_df = exploded_df.withColumn(
        "block", F.xxhash64(F.monotonically_increasing_id(), "positions", "words")
    )
    blocks_df, num_blocks = store_and_count(
        materialize,
        exploded_df.drop("rows", "positions") if shuffle.reread else exploded_df,
    )

    num_sampled = (
        blocks_df.select(F.explode("sampled").alias("hash"))
        .agg(F.approx_count_distinct("hash"))
        .first()[0]
    )
    buckets = max(
        get_parallelism(texts_df.sparkSession),
        math.ceil(num_sampled * _HASH_SAMPLING / shuffle.bucket_words),
    )
    requests_df = blocks_df.select("block", "words").mapInArrow(
        partial(_build_requests, buckets), _REQUEST_SCHEMA
    )
    responses_df = requests_df.repartitionById(buckets, "bucket").mapInArrow(
        partial(_encode_bucket, vocabulary), _RESPONSE_SCHEMA
    )

    num_partitions = max(
        get_parallelism(texts_df.sparkSession), math.ceil(num_blocks / BLOCKS_PER_TASK)
    )
    block_responses_df = (
        responses_df.repartition(num_partitions, "block")
        .groupBy("block")
        .agg(F.collect_list("parcel").alias("parcels"))
    )
    positions_df = (
        (exploded_df if shuffle.reread else blocks_df)
        .select("block", "rows", "positions")
        .repartition(num_partitions, "block")
    )
    reread_error = F.raise_error(
        "The table gave other rows when it was read again; encode it without reread"
    )
    return positions_df.join(
        block_responses_df.hint("merge"), "block", "left"
    ).withColumn("parcels", F.coalesce("parcels", reread_error))


def _decode_token_ids(
    df: DataFrame,
    to_id_batches: Callable,
    row_type: StructType,
    vocabulary: RankedTokens,
) -> DataFrame:
    """Convert the input batches to ``row`` and ``token_ids`` with ``to_id_batches``, then add ``decoded``."""
    schema = StructType.fromDDL("token_id int, positions binary").add(
        "rows", ArrayType(row_type)
    )
    exploded_df = df.mapInArrow(
        lambda batches: _buffer_batches(_explode_ids(to_id_batches(batches))), schema
    )
    # A broadcast join streams its left side in order, so each block row still follows its token id rows.
    joined_df = exploded_df.join(
        F.broadcast(token_table(df.sparkSession, vocabulary)), "token_id", "left"
    )
    schema = StructType.fromDDL("token_ids array<int>, decoded binary").add(
        "row", row_type
    )
    return joined_df.mapInArrow(_decode_blocks, schema)


def _pack_columns(names: Sequence[str]) -> Column:
    """Pack the columns into a struct that is never empty, using positional field names to avoid collisions."""
    return F.struct(
        [column(name).alias(f"_{i}") for i, name in enumerate(names)] or F.lit(0)
    ).alias("row")


def _unpack_columns(names: Sequence[str]) -> list[Column]:
    return [F.col("row")[f"_{i}"].alias(name) for i, name in enumerate(names)]


def _explode_block(kinds: np.ndarray, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a block. Sorting by descending frequency, then word, helps both positions and words compress."""
    pretokens = pretokenize(docs["text"], kinds, specials=())
    dict_encoded = pretokens.values.dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    word_counts = pa.table(
        {"count": np.bincount(codes), "word": dict_encoded.dictionary}
    )
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    words = dict_encoded.dictionary.take(order)
    dict_indices = np.argsort(order).astype(np.uint32)[codes]
    hashes = _hash_words(words)
    yield pa.record_batch(
        {
            "positions": [pack_varints(np.diff(pretokens.bounds), dict_indices)],
            "words": [pack_varints(*_words_to_arrays(words))],
            "sampled": [hashes[hashes % _HASH_SAMPLING == 0]],
            "rows": to_list_array([0, len(docs)], docs["row"]),
        }
    )


def _build_requests(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one request per block and bucket, containing delta-encoded dictionary indices and their words."""
    for batch in batches:
        for block_id, packed_words in zip(batch["block"].to_pylist(), batch["words"]):
            words = _arrays_to_words(*unpack(packed_words.as_py()))
            bucket_ids = (_hash_words(words) % buckets).astype(np.int32)
            dict_indices = np.argsort(bucket_ids, kind="stable")
            # Send at least one request, even for a block with no words, so that every block gets a response.
            target_buckets = np.union1d(bucket_ids, np.int32(block_id % buckets))
            index_groups = np.split(
                dict_indices, bucket_ids[dict_indices].searchsorted(target_buckets[1:])
            )
            messages = [
                pack_varints(
                    np.diff(group, prepend=0), *_words_to_arrays(words.take(group))
                )
                for group in index_groups
            ]
            yield pa.record_batch(
                {
                    "bucket": target_buckets,
                    "block": np.full(len(target_buckets), block_id),
                    "parcel": messages,
                }
            )


def _encode_bucket(
    vocabulary: RankedTokens, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-join incoming requests with the bucket's cached words, encoding only the cache misses."""
    cached_words = pa.array([], pa.binary())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for batch_slice in iter_batch_slices(batch, "parcel", _MESSAGE_BYTES):
            index_deltas, lengths, word_bytes = zip(
                *map(unpack, batch_slice["parcel"].to_pylist())
            )
            words = _arrays_to_words(
                np.concatenate(lengths), np.concatenate(word_bytes)
            )
            dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
            cached_ids = pa.concat_arrays(
                [
                    cached_ids,
                    vocabulary.encode(dict_encoded.dictionary[len(cached_words) :]),
                ]
            )
            matched_ids = cached_ids.take(dict_encoded.indices[len(cached_words) :])
            cached_words = dict_encoded.dictionary
            offsets, flat_ids = (
                matched_ids.offsets.to_numpy(),
                matched_ids.values.to_numpy(),
            )
            messages = [
                pack_varints(
                    deltas,
                    np.diff(offsets[start : end + 1]),
                    flat_ids[offsets[start] : offsets[end]],
                )
                for deltas, (start, end) in zip(
                    index_deltas,
                    pairwise(counts_to_offsets(list(map(len, index_deltas)))),
                )
            ]
            yield pa.record_batch({"block": batch_slice["block"], "parcel": messages})


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, positions, messages in zip(
            batch["rows"], batch["positions"], batch["parcels"]
        ):
            index_deltas, counts, flat_ids = zip(*map(unpack, messages.as_py()))
            ids = to_list_array(
                counts_to_offsets(np.concatenate(counts)),
                np.concatenate(flat_ids).astype(np.int32),
            )
            ids_by_word = ids.take(
                np.argsort(
                    np.concatenate([np.cumsum(deltas) for deltas in index_deltas])
                )
            )
            words_per_text, dict_indices = unpack(positions.as_py())
            ids_by_position = ids_by_word.take(dict_indices)
            token_ids = to_list_array(
                ids_by_position.offsets.to_numpy()[counts_to_offsets(words_per_text)],
                ids_by_position.values,
            )
            yield pa.record_batch({"token_ids": token_ids, "row": rows.values})
    release_unused_memory()


def _explode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, emit one row per distinct id, then one with the source rows and each position's dictionary index."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch, "token_ids", BLOCK_BYTES):
            dict_encoded = (
                batch_slice["token_ids"]
                .flatten()
                .dictionary_encode(null_encoding="encode")
            )
            positions = pa.array(
                [
                    pack_varints(
                        pc.list_value_length(batch_slice["token_ids"]).to_numpy(),
                        dict_encoded.indices.to_numpy(),
                    )
                ]
            )
            block = pa.table(
                {
                    "positions": positions,
                    "rows": to_list_array([0, len(batch_slice)], batch_slice["row"]),
                }
            )
            distinct_ids = pa.table({"token_id": dict_encoded.dictionary})
            yield from pa.concat_tables(
                [distinct_ids, block], promote_options="default"
            ).to_batches()
        release_unused_memory()


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_batches = []
    for batch in batches:
        start = 0
        for i in pc.indices_nonzero(batch["positions"].is_valid()).to_pylist():
            lookup = pa.concat_batches([*pending_batches, batch[start:i]])
            ids_per_text, dict_indices = unpack(batch["positions"][i].as_py())
            (data, byte_offsets), offsets = flat_bytes(
                lookup["bytes"].fill_null(b"").take(dict_indices)
            ), counts_to_offsets(ids_per_text)
            token_ids = to_list_array(offsets, lookup["token_id"].take(dict_indices))
            decoded = unflatten_bytes(data, byte_offsets[offsets])
            yield pa.record_batch(
                {
                    "token_ids": token_ids,
                    "decoded": decoded,
                    "row": batch["rows"][i].values,
                }
            )
            pending_batches, start = [], i + 1
        pending_batches.append(batch[start:])
        release_unused_memory()


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > _BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def _words_to_arrays(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(words)
    return np.diff(offsets), np.frombuffer(data, np.uint8)


def _arrays_to_words(lengths: np.ndarray, word_bytes: np.ndarray) -> pa.BinaryArray:
    return unflatten_bytes(
        word_bytes.astype(np.uint8).tobytes(), counts_to_offsets(lengths)
    )


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a deterministic, non-negative hash of each word. Words must be non-empty."""
    lengths, word_bytes = _words_to_arrays(words)
    sums = np.add.reduceat(
        splitmix64(expand_counts(lengths)[1] << 8 | word_bytes),
        counts_to_offsets(lengths)[:-1],
    )
    return (splitmix64(sums) >> np.uint64(1)).astype(np.int64)
