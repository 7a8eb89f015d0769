"""Test periodic run detection against a brute-force reference. All text is synthetic."""

import random
import re
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwright.llm.periodic_runs import (
    RunThresholds,
    _build_tiles,
    collapse_runs,
    find_periodic_runs,
    z_function,
)
from millwright.llm.queries import run_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, rule=RunThresholds()):
    """Return (start, length, period) for each run, keeping only the smallest period of each span."""
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(
                rule.min_words, rule.min_repeats * period
            ):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapsed_text(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]


def make_repetitive_texts(count):
    rng = random.Random(5)
    nested = [
        make_nested_repeats(rng, 0)
        + make_nested_repeats(rng, rng.randint(1, 3))
        + ["a"]
        for _ in range(count)
    ]
    binary_sequences = [rng.choices("ab", k=rng.randrange(120)) for _ in range(count)]
    return [" ".join(words) for words in nested + binary_sequences]


def assert_matches_brute_force(spark, texts, rule=RunThresholds()):
    rows = collect_sorted_by_id(
        collapse_runs(find_periodic_runs(make_documents(spark, texts), rule=rule))
    )
    for text, row in zip(texts, rows, strict=True):
        runs = brute_force_runs(split_words(text), rule)
        assert (row["runs"], row["collapsed"]) == (
            runs,
            reference_collapsed_text(split_words(text), runs),
        ), text


@pytest.mark.parametrize(
    "rule", [RunThresholds(), RunThresholds(2, 2), RunThresholds(40, 3)]
)
def test_runs_match_brute_force(spark, rule):
    assert_matches_brute_force(
        spark, EDGE_CASE_TEXTS + make_repetitive_texts(150), rule
    )


def test_runs_at_threshold_are_found_at_every_offset(spark):
    texts = [
        " ".join(
            [
                *(f"x{i}" for i in range(offset)),
                *(f"w{i % period}" for i in range(length)),
                *suffix,
            ]
        )
        for period in (1, 2, 3, 4, 7, 8, 15, 16)
        for length in (max(6, 4 * period) - 1, max(6, 4 * period))
        for offset in range(25)
        for suffix in ([], ["y"])
    ]
    assert_matches_brute_force(spark, texts)


def test_skewed_periodic_text_is_joined_without_broadcast(spark, salted_joins):
    assert_matches_brute_force(
        spark, ["so\tit goes\n" * 5] * 60 + make_repetitive_texts(10) + [None] * 20
    )


def test_very_long_texts_and_periods(spark):
    texts = ["la " * 100_000, "once " + (make_random_text(20_000) + " ") * 4 + "end"]
    rows = collect_sorted_by_id(
        collapse_runs(find_periodic_runs(make_documents(spark, texts)))
    )
    assert [row["runs"] for row in rows] == [[(0, 100_000, 1)], [(1, 80_000, 20_000)]]
    assert [row["collapsed"] for row in rows] == [
        "la",
        f"once {make_random_text(20_000)} end",
    ]


def test_non_repetitive_text_produces_no_tiles():
    batch = pa.record_batch(
        {"digest": [b"a"], "text": [make_random_text(5000, vocabulary=500)]}
    )
    assert sum(map(len, _build_tiles(RunThresholds(), batch))) == 0


def test_longest_run_breaks_ties_by_earliest_start(spark):
    no_runs_row, tied_row = collect_sorted_by_id(
        run_digests(make_documents(spark, [None, "x " + "a b " * 4 + "a " + "c " * 9]))
    )
    assert (
        no_runs_row[1:6] == (0, None, None, None, None)
        and no_runs_row["runs_sha256"] == no_runs_row["collapsed_sha256"]
    )
    assert tied_row[1:6] == (2, 1, 9, 2, 4500)


@given(st.lists(st.integers(0, 1), max_size=30))
def test_z_function(items):
    assert (
        z_function(items, 20)
        == [len(commonprefix([items, items[i:]])) for i in range(len(items))][:20]
    )
