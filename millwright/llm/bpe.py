"""Byte-level BPE encoding and decoding with a pretrained vocabulary, without a shuffle.

Each task processes its partition in large slices. It applies merges to all distinct pre-tokenized pieces of a slice
at once, in rank order, and then maps the resulting tokens back to every occurrence.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwright.functions.values import column
from millwright.llm.arrays import to_list_array, to_struct_array, counts_to_offsets
from millwright.llm.expressions import sanitize_text
from millwright.llm.pair_index import MergeRules, merge_pieces
from millwright.llm.pieces import character_kinds, pretokenize
from millwright.llm.tables import with_struct_fields
from millwright.llm.texts import apply_sliced_udf, unflatten_bytes, flat_bytes
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Larger slices re-encode fewer duplicate pieces, but each needs about 30 times its size in memory.
INDEX_BYTES = 2 * 2**20


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE vocabulary and merge rules, serialized with each task. Size depends only on the tokenizer file (a few MB)."""

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    rules: MergeRules
    specials: Mapping[bytes, int]
    kinds: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = pretokenize(texts, self.kinds, self.specials)
        dict_encoded = pieces.values.dictionary_encode()
        tokens = self._tokens_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(tokens.offsets.to_numpy()[pieces.bounds], tokens.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = flat_bytes(
            self.spellings.take(
                pa.array(
                    flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings))
                )
            )
        )
        texts = unflatten_bytes(
            data,
            offsets[
                counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _tokens_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = flat_bytes(pieces)
        tokens, offsets = merge_pieces(
            self.byte_ids[np.frombuffer(data, np.uint8)], offsets, self.rules
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], pa.list_(pa.int32())
        )
        special_indices = (
            pc.index_in(pieces, pa.array(list(self.specials), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        take_indices = np.where(
            special_indices < 0, np.arange(len(pieces)), len(pieces) + special_indices
        )
        return pa.concat_arrays([to_list_array(offsets, tokens), special_ids]).take(
            take_indices
        )


def load_tokenizer(path: str) -> BytePairTokenizer:
    """Load a ``tokenizers`` JSON file. Unsupported settings that would affect tokenization raise ``ValueError``."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    vocabulary = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    rules = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {idx: token for token, idx in special_tokens.items()}
    id_to_bytes |= {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in vocabulary.items()
        if idx not in id_to_bytes
    }
    return BytePairTokenizer(
        spellings=pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        byte_ids=np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        rules=MergeRules(np.array(rules, np.int32).reshape(-1, 3)),
        specials=special_tokens,
        kinds=character_kinds(),
    )


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` package without special token insertion, truncation or padding.

    Special tokens that appear literally in the text map to their own ids. Null or empty text produces no tokens, and
    text of any length is encoded in full. Duplicate rows get the same ids. An existing ``token_ids`` column is
    overwritten; all others are preserved. Empty input produces empty output.
    """
    return docs.withColumn(
        "token_ids",
        apply_sliced_udf(
            tokenizer.encode, "array<int>", sanitize_text(text_col), limit=INDEX_BYTES
        ),
    )


def decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into ``decoded``, overwriting any existing column of that name.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return docs.withColumn(
        "decoded",
        apply_sliced_udf(
            tokenizer.decode, "string", column(ids_col), limit=INDEX_BYTES
        ),
    )


def round_trip(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return to_struct_array(token_ids=ids, decoded=tokenizer.decode(ids))

    return_type = "struct<token_ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs,
        apply_sliced_udf(
            encode_and_decode, return_type, sanitize_text(text_col), limit=INDEX_BYTES
        ),
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes use their Latin-1 character; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "conditional added tokens": any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    } | {name: model.get(name) for name in unsupported_model_options}
    violations = [name for name, enabled in unsupported.items() if enabled]
    if violations:
        raise ValueError(
            f"Only plain byte-level BPE is supported, but the tokenizer has {', '.join(violations)}"
        )
