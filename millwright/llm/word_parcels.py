"""Exchange per-word statistics between blocks of texts and a vocabulary that is too large to broadcast.

A block holds a few megabytes of texts, dictionary-encoded against its own distinct words. The vocabulary is
hash-partitioned into buckets. Each message (parcel) between a block and a bucket is a single row whose cells hold
arrays with one entry per word. A word is therefore shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import to_list_array, to_struct_array, counts_to_offsets
from millwright.llm.packing import pack_varints, unpack
from millwright.llm.texts import (
    WHITE_SPACE,
    Words,
    apply_sliced_udf,
    unflatten_bytes,
    flat_bytes,
    split_words,
    string_hashes,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

_BLOCK_ASSIGNMENT_SCHEMA = """struct<block: bigint, place: bigint, tokens: binary,
    parcels: array<struct<bucket: bigint, words: binary, counts: binary>>>"""


def assign_blocks(text: Column, buckets: int, block_bytes: int) -> Column:
    """Assign each text a ``block`` and a row index, ``place``. A block's first row also has its ``tokens`` and ``parcels``.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. Block ids are random, so the column must
    be materialized before use.
    """
    return apply_sliced_udf(
        partial(_build_block, buckets),
        _BLOCK_ASSIGNMENT_SCHEMA,
        text,
        limit=block_bytes,
        fill=True,
    )


def split_tokens_and_messages(
    materialized_df: DataFrame, assignment_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: ``tokens`` per ``block``, and ``words`` with ``counts`` per ``block`` and ``bucket``."""
    blocks_df = materialized_df.select(f"{assignment_col}.*")
    return blocks_df.filter("place = 0").select("block", "tokens"), blocks_df.select(
        "block", F.inline("parcels")
    )


@dataclass(frozen=True)
class Block:
    """A block's dictionary-encoded texts. ``words`` indexes into the block's messages, concatenated in bucket order."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Table) -> Block:
        word_ids, lengths, message_indices = unpack(tokens["tokens"][0].as_py())
        return cls(message_indices[word_ids], counts_to_offsets(lengths))


def encode_array_cells(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Serialize an array's rows into one binary cell per offset range, or a single cell if ``offsets`` is omitted."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    return unflatten_bytes(
        values.tobytes(), offsets * values.itemsize * int(np.prod(values.shape[1:]))
    )


def decode_array_cells(
    cells: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary cells into values and offsets. Inverse of :func:`encode_array_cells`."""
    data, byte_offsets = flat_bytes(_combine_chunks(cells))
    return np.frombuffer(data, dtype), byte_offsets // np.dtype(dtype).itemsize


def encode_word_cells(
    words: pa.BinaryArray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    data, byte_offsets = flat_bytes(pc.binary_join_element_wise(words, b"", b" "))
    return unflatten_bytes(data, byte_offsets[[0, -1] if offsets is None else offsets])


def decode_word_cells(cells: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(_combine_chunks(cells), WHITE_SPACE)


def _combine_chunks(cells: pa.Array | pa.ChunkedArray) -> pa.Array:
    return cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells


def _build_block(buckets: int, texts: pa.Array) -> pa.StructArray:
    """Encode texts as a block. Word ids follow first occurrence, so frequent words get small ids, which pack best."""
    words = split_words(texts, WHITE_SPACE, lower=True)
    dict_encoded = words.values.dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    bucket_ids = (string_hashes(dict_encoded.dictionary) % np.uint64(buckets)).view(
        np.int64
    )
    order = np.argsort(bucket_ids, kind="stable")
    message_indices = np.empty_like(order)
    message_indices[order] = np.arange(len(order))
    target_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    messages = to_struct_array(
        bucket=target_buckets,
        words=encode_word_cells(
            dict_encoded.dictionary.take(order), counts_to_offsets(bucket_sizes)
        ),
        counts=encode_array_cells(
            np.bincount(word_ids).astype(np.uint32)[order],
            counts_to_offsets(bucket_sizes),
        ),
    )
    return to_struct_array(
        block=np.full(len(texts), secrets.randbits(63)),
        place=np.arange(len(texts)),
        tokens=pa.array(
            [
                pack_varints(word_ids, np.diff(words.bounds), message_indices),
                *[None] * (len(texts) - 1),
            ],
            pa.binary(),
        ),
        parcels=to_list_array(
            np.append(0, np.full(len(texts), len(messages))), messages
        ),
    )
