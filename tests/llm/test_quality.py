import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.quality import judge_quality
from millwright.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    positions,
    make_random_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return sorted(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    num_repeated_words = len(repeated_ngram_positions(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "longest_repeat": next(
            n
            for n in range(len(words) + 1)
            if not repeated_ngram_positions(words, n + 1)
        ),
        "base_failed": len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 2, 4]), max_size=70),
    st.integers(1, 4),
    st.sampled_from([-1, 1, 5]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, sentinel):
    symbols = pattern * repeats + [sentinel]
    suffix_order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    lcp_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert suffix_array(np.array(symbols)).tolist() == suffix_order
    assert lcp_array(np.array(symbols), np.array(suffix_order)).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_quality_metrics_match_reference(spark):
    rng = random.Random(12)
    parts = [make_random_text(size, size, 30) for size in (1, 2, 3, 19, 20, 25)] + [
        "#é*",
        "W1",
        "a b",
        "<|>",
        "😀",
    ]
    separators = [" ", "\n", "\n", "\t\n \n", "\r\n"]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators)
            for _ in range(rng.randint(1, 16))
        )
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS + texts[:5]
    for text, row in zip(
        texts,
        collect_sorted_by_id(judge_quality(make_documents(spark, texts))),
        strict=True,
    ):
        expected = reference_quality_metrics(text or "")
        assert {name: row[name] for name in expected} == expected
        assert positions(row["repeat_spans"]) == repeated_ngram_positions(
            WORD_PATTERN.findall(text or ""), 20
        )


def test_rejects_documents_just_past_each_threshold(spark):
    def make_text_with_repeat(repeat_length, filler_length):
        return f"{make_random_text(repeat_length, 1)} {make_random_text(filler_length, 2)} {make_random_text(repeat_length, 1)}"

    texts = [
        make_random_text(50),
        make_random_text(49),
        make_text_with_repeat(30, 140),
        make_text_with_repeat(30, 139),
        make_text_with_repeat(200, 5000),
        make_text_with_repeat(201, 5000),
    ]
    rows = collect_sorted_by_id(judge_quality(make_documents(spark, texts)))
    assert [row["kept"] for row in rows] == [True, False] * 3
    assert [row["base_failed"] for row in rows] == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]


def test_very_long_texts_are_scored_without_truncation(spark):
    repeated_word_row, trailing_repeat_row = collect_sorted_by_id(
        judge_quality(
            make_documents(
                spark,
                [
                    "again " * 300_000,
                    f"{make_random_text(300_000)} {make_random_text(400)}",
                ],
            )
        )
    )
    assert (repeated_word_row["longest_repeat"], repeated_word_row["repeat_share"]) == (
        299_999,
        1,
    )
    assert list(map(tuple, trailing_repeat_row["repeat_spans"])) == [
        (0, 400),
        (300_000, 300_400),
    ]
