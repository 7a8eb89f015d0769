import random
import re
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import decontamination
from millwright.llm.decontamination import PART_BYTES, find_contamination
from millwright.llm.wu_manber import WuManber
from millwright.operators.frames import create_small_df
from millwright.sources.files import write_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    positions,
    make_random_text,
)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(text, items):
    words = split_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hits |= set(range(start, start + ngram_size))
                item_ids |= set() if item_id is None else {str(item_id)}
    return (
        len(words),
        sorted(hits),
        len(hits),
        sorted(item_ids),
        bool(hits) and 20 * len(hits) >= len(words),
    )


def search(spark, texts, items, **options):
    benchmark_df = create_small_df(spark, items, "item_id bigint, text string")
    rows = collect_sorted_by_id(
        find_contamination(make_documents(spark, texts), benchmark_df, **options)
    )
    return [
        (
            row.n_words,
            positions(row.hit_spans),
            row.n_hit,
            row.item_ids,
            row.contaminated,
        )
        for row in rows
    ]


@settings(deadline=None, database=None)
@given(st.integers(1, 8), st.integers(0, 400), st.integers(0, 2**32))
def test_wu_manber_finds_every_occurrence(ngram_size, num_words, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 2, (20, ngram_size)), axis=0)
    words = rng.integers(0, 2, num_words)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    expected = [
        (i, pattern_ids[ngram])
        for i in range(num_words)
        if (ngram := tuple(words[i : i + ngram_size])) in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(words))) == expected


def test_shift_table_skips_most_positions(monkeypatch):
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 13)))
    probe_counts = []
    block_hashes = matcher._block_hashes
    monkeypatch.setattr(
        matcher,
        "_block_hashes",
        lambda words, ends: probe_counts.append(len(ends)) or block_hashes(words, ends),
    )
    matcher.search(rng.integers(0, 1000, 100_000))
    assert sum(probe_counts) < 12_000


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 500])
def test_hits_match_brute_force_ngram_search(spark, part_bytes):
    rng = random.Random(4)
    items = [
        (i, make_random_text(size, i))
        for i, size in enumerate([1, 2, 5, 12, 13, 14, 30, 30, 40, 9, 20])
    ]
    items += [
        items[6],
        (11, items[6][1]),
        (None, make_random_text(15, 12)),
        (13, None),
        (14, "?!"),
        (15, "Éé z"),
        (16, "a a"),
    ]
    tokenized_items = [split_words(text) for _, text in items]

    def sample_passage():
        words = rng.choice(tokenized_items)[rng.choice([0, 0, 3]) :][
            : rng.choice([12, 13, 50])
        ]
        return rng.choice([" ", ", ", "_\n"]).join(words).upper()

    texts = [
        " ".join(
            [
                sample_passage(),
                make_random_text(rng.randint(0, 300), 100 + seed),
                sample_passage(),
            ]
        )
        for seed in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Éé-Z",
        "éé z",
        make_random_text(50_000, 99) + " " + items[8][1],
    ]
    expected = [reference_contamination(text, items) for text in texts]
    assert 20 < sum(row[-1] for row in expected) < 140
    assert search(spark, texts, items, part_bytes=part_bytes) == expected


def test_flags_five_percent_overlap_and_ngrams_do_not_span_documents(spark):
    item_words = make_random_text(13, 1).split()
    texts = [" ".join(item_words[:6]), " ".join(item_words[6:])] * 6 + [
        " ".join(item_words + ["x"] * padding) for padding in (247, 248)
    ]
    actual = search(spark, texts, [(1, " ".join(item_words))])
    assert [(row[2], row[4]) for row in actual] == [(0, False)] * 12 + [
        (13, True),
        (13, False),
    ]


def test_ten_benchmark_parts_materialize_less_than_corpus_size(
    spark, tmp_path, monkeypatch
):
    items = [(i, make_random_text(40, i)) for i in range(40)]
    texts = [
        f"{make_random_text(2000, 100 + i)} {items[i % 40][1]}" for i in range(200)
    ]
    folders = (str(tmp_path / str(i)) for i in count())
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda frame: write_parquet(frame, next(folders)),
    )
    actual = search(
        spark, texts, items, part_bytes=sum(len(text) for _, text in items) // 10
    )
    assert [row[3] for row in actual] == [[str(i % 40)] for i in range(200)]
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < sum(map(len, texts)) / 10
    )


def test_empty_benchmark_produces_no_hits(spark):
    assert search(spark, ["two words"], []) == [(2, [], 0, [], False)]
