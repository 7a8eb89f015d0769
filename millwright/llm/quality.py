"""Quality checks that flag short or repetitive documents.

Repeats are detected with a word-level suffix array. Each document is evaluated in the task that reads it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    to_struct_array,
    factorize,
    offsets_to_row_indices,
    spans_by_row,
    merge_spans,
)
from millwright.llm.expressions import SPANS_SCHEMA, total_span_length, sanitize_text
from millwright.llm.suffix_array import maximal_repeats
from millwright.llm.tables import with_struct_fields
from millwright.llm.texts import WHITE_SPACE, apply_sliced_udf, flat_bytes, split_words
from millwright.session import register_module_by_value

register_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"

# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_NOT_WORD_CHARACTERS = WHITE_SPACE + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    f"longest_repeat: bigint, repeat_spans: {SPANS_SCHEMA}>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, as word counts and fractions. All occurrences of a repeat count, including the first.

    The base rules require ``min_words`` words, with at most ``max_phrase_share`` in repeats of ``phrase_words`` or
    more. Good text may repeat a phrase or sentence but rarely a passage, so repeats of ``passage_words`` or more
    may cover at most ``max_passage_share`` of the words, and no repeat may exceed ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_share: float = 0.5
    passage_words: int = 20
    max_passage_share: float = 0.3
    max_repeat_words: int = 200


def judge_quality(
    docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each text, a ``base_failed`` flag, and the overall pass flag ``kept``.

    Words are split on ASCII whitespace and compared exactly. The metrics are ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in repeated phrases), ``longest_repeat``, ``repeat_spans`` (word positions of the
    repeated passages) and ``repeat_share`` (the fraction of words they cover). Occurrences of a repeat may overlap.

    Null and empty texts score 0 on every metric and are rejected. Long texts are never truncated, and rows are
    evaluated independently, so duplicates get the same result. Existing output columns are overwritten, and all
    others are preserved. Empty input produces empty output.
    """
    with_metrics = with_struct_fields(
        docs,
        apply_sliced_udf(
            partial(_compute_metrics, rules), _METRICS_SCHEMA, sanitize_text(text)
        ),
    )
    denominator = F.greatest("n_words", F.lit(1))
    base_failed = (F.col("n_words") < rules.min_words) | (
        F.col("n_repeat_words") / denominator > rules.max_phrase_share
    )
    is_repetitive = (F.col("repeat_share") > rules.max_passage_share) | (
        F.col("longest_repeat") > rules.max_repeat_words
    )
    evaluated = with_metrics.withColumns(
        {
            "repeat_share": total_span_length(F.col("repeat_spans")) / denominator,
            "base_failed": base_failed,
        }
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & ~is_repetitive)


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    # Give each text a disjoint symbol range, with its lowest symbol as a terminator, so repeats cannot span texts.
    words = split_words(texts, WHITE_SPACE)
    row_offsets = words.bounds + np.arange(len(words.bounds))
    row_indices = offsets_to_row_indices(row_offsets)
    starts, ends = maximal_repeats(
        row_indices << 32 | np.insert(factorize(words.values) + 1, words.bounds[1:], 0)
    )
    lengths = ends - starts

    longest_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeats, row_indices[starts], lengths)
    is_phrase = lengths >= rules.phrase_words
    is_passage = lengths >= rules.passage_words
    phrase_starts, phrase_ends = merge_spans(starts[is_phrase], ends[is_phrase])

    data, byte_offsets = flat_bytes(texts)
    counts = np.array(
        [
            _compute_basic_counts(data[start:stop])
            for start, stop in pairwise(byte_offsets.tolist())
        ],
        np.int64,
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=counts[:, 0],
        n_symbols=counts[:, 1],
        n_dup_lines=counts[:, 2],
        n_repeat_words=np.bincount(
            row_indices[phrase_starts], phrase_ends - phrase_starts, len(texts)
        ).astype(np.int64),
        longest_repeat=longest_repeats,
        repeat_spans=spans_by_row(
            row_offsets, *merge_spans(starts[is_passage], ends[is_passage])
        ),
    )


def _compute_basic_counts(text: bytes) -> tuple[int, int, int]:
    """Count the word characters, symbols and duplicate lines in a text."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    word_chars = text.translate(None, _NOT_WORD_CHARACTERS)
    return (
        len(word_chars),
        len(word_chars) - len(word_chars.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )
