"""Pre-tokenize text into pieces for byte-level BPE. Merges never cross piece boundaries.

A piece is a run of letters, digits or other symbols with an optional leading space, an English contraction such
as 've, a run of whitespace, or a special token.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from millwright.llm.texts import Words, unflatten_bytes, flat_bytes
from millwright.session import register_module_by_value

register_module_by_value(__name__)

LETTER, DIGIT, MARK, SPACE = range(4)

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class. Uses ``tokenizers`` because Unicode versions disagree on letters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify_character(character: str) -> int:
        class_matches = (
            len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1
            for sample in "a1!"
        )
        return next(
            (
                char_class
                for char_class, is_match in zip((LETTER, DIGIT, MARK), class_matches)
                if is_match
            ),
            SPACE,
        )

    # All letters, digits and whitespace are in the first four Unicode planes. Surrogates are invalid, so skip them.
    code_points = np.r_[: ord(" "), ord(" ") + 1 : 0xD800, 0xE000:0x40000]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    char_classes = np.full(sys.maxunicode + 1, MARK, np.uint8)
    for _, (start, end) in pre_tokenizer.pre_tokenize_str(all_chars):
        char_classes[code_points[start:end]] = classify_character(all_chars[start])
    char_classes[ord(" ")] = SPACE
    return char_classes


def pretokenize(
    texts: pa.Array, char_classes: np.ndarray, specials: Collection[bytes]
) -> Words:
    """Split valid UTF-8 texts into pieces, using the lookup table from :func:`character_kinds`."""
    data, offsets = flat_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = _byte_kinds(data, char_classes)
    special_spans = _special_spans(data, offsets, specials)

    # Text boundaries and both ends of a special token are hard boundaries that no splitting rule may cross.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans.ravel()] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is an ASCII space, attach it to the next piece.
    is_whitespace = byte_classes == SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace & (byte_values[:-1] < 0x80)
    is_start[1:-1] &= ~(is_last_whitespace & (byte_values[:-1] == ord(" ")))
    multibyte_ends = np.flatnonzero(is_last_whitespace & (byte_values[:-1] >= 0x80))
    is_start[
        np.where(
            byte_values[multibyte_ends - 1] >= 0xC0,
            multibyte_ends - 1,
            multibyte_ends - 2,
        )
    ] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (byte_values == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[byte_values[matches + step] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    piece_offsets = np.flatnonzero(is_start)
    return Words(
        unflatten_bytes(data, piece_offsets), np.searchsorted(piece_offsets, offsets)
    )


def _byte_kinds(data: bytes, char_classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(
        data.translate(char_classes[:256].tobytes()), np.uint8
    ).copy()
    multibyte_indices = np.flatnonzero(byte_values >= 0x80)
    code_points = np.frombuffer(
        byte_values[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[multibyte_indices] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def _special_spans(
    data: bytes, offsets: np.ndarray, specials: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in specials if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_ranges = zip(offsets[:-1], offsets[1:]) if present_tokens else ()
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
