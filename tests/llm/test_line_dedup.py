import random

import numpy as np
import pytest

from millwright.llm.line_dedup import MinRunLength, remove_repeated_runs, window_minima
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    positions,
    make_random_text,
)


def reference_duplicate_lines(texts, min_length):
    """Find each text's duplicate line numbers by brute force, checking every run that meets ``min_length``."""
    seen, duplicates = set(), []
    for text in texts:
        lines = [
            (i, line.strip())
            for i, line in enumerate((text or "").encode().split(b"\n"))
            if line.strip()
        ]
        duplicates.append(set())
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                line_numbers, run = zip(*lines[start:end])
                if (
                    len(run) >= min_length.lines
                    or sum(len(line.split()) for line in run) >= min_length.words
                ):
                    duplicates[-1] |= set(line_numbers) if run in seen else set()
                    seen.add(run)
    return duplicates


@pytest.mark.parametrize(
    "least", [MinRunLength(), MinRunLength(1, 1), MinRunLength(5, 90)], ids=str
)
def test_removed_lines_match_brute_force_reference(spark, least):
    rng = random.Random(7)
    pool = [
        make_random_text(size, seed)
        for seed, size in enumerate([1, 2, 3, 4, 20, 24, 26, 49, 50, 100])
    ] + ["", "  "]

    def sample_line():
        return (
            rng.choice(pool) + rng.choice(["", "", " \r"])
            if rng.random() < 0.85
            else make_random_text(3, rng.random())
        )

    texts = EDGE_CASE_TEXTS + [
        "\n".join(sample_line() for _ in range(rng.randint(1, 25))) for _ in range(120)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_runs(make_documents(spark, texts), least=least)
    )
    for text, row, expected in zip(
        texts, rows, reference_duplicate_lines(texts, least), strict=True
    ):
        lines, removed = (text or "").split("\n"), positions(row["removed_runs"])
        assert {i for i in removed if lines[i].strip()} == expected
        assert row["n_removed_lines"] == len(removed)
        assert row["text"] == (
            text and "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )


def test_winnowing_keeps_a_fingerprint_in_every_window_and_drops_most_others():
    hashes = np.random.default_rng(0).integers(0, 2**60, 10_000)
    is_selected = window_minima(
        hashes, np.ones(10_000, int), np.array([0, 10_000]), MinRunLength(lines=7)
    )
    assert np.lib.stride_tricks.sliding_window_view(is_selected, 7).any(axis=1).all()
    assert is_selected.mean() == pytest.approx(2 / 8, abs=0.02)


def test_detects_duplicate_run_whose_lines_first_appeared_separately(spark):
    texts = ["a\nx\nb\ny\nc", "top\na\nb\nc", "a\n\nb\nc\nend", "a\nb"]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_runs(make_documents(spark, texts))
        )
    ] == [*texts[:2], "end", "a\nb"]


@pytest.mark.parametrize("salted", [False, True])
def test_keeps_only_first_occurrence_of_long_and_frequent_runs(spark, request, salted):
    if salted:
        request.getfixturevalue("salted_joins")
    block = "\n".join(f"line {i}" for i in range(20_000))
    texts = [block, f"before\n{block}\nafter", "ha\n" * 5000 + "end"] + [
        f"own {i}\n{make_random_text(60)}" for i in range(300)
    ]
    actual = [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_runs(make_documents(spark, texts))
        )
    ]
    assert actual == [block, "before\nafter", "ha\nend", texts[3]] + [
        f"own {i}" for i in range(1, 300)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = make_documents(spark, ["a\nb\nc"] * 4, [None, 5, 5, 9])
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_sorted_by_id(remove_repeated_runs(docs))
    ]
    assert actual == [(5, "a\nb\nc"), (5, "a\nb\nc"), (9, ""), (None, "")]
