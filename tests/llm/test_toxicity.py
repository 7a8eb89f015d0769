import math
import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from millwright.llm.block_max import BlockMaxIndex
from millwright.llm.toxicity import KnnConfig, fit_toxicity, fit_platt_scaling
from millwright.operators.frames import create_small_df
from tests.llm.corpus import collect_sorted_by_id, make_documents, make_random_text

# Invented words that stand in for insults.
INSULTS = ["grumbler", "snorkwit", "Blätherskite", "mudlark", "dunderpate"]

NO_WORD_FILTER_OPTIONS = {"min_odds_ratio": 0, "min_association": -1}


def make_labelled_texts(count):
    rng = random.Random(6)
    targets = [int(i % 6 == 0) for i in range(count)]
    suffixes = [
        ", ".join(rng.choices(INSULTS, k=rng.randint(2, 5) * target))
        for target in targets
    ]
    return [
        f"{make_random_text(rng.randint(20, 200), seed, 3000)} {suffix}"
        for seed, suffix in enumerate(suffixes)
    ], targets


def labels(spark, rows):
    return create_small_df(spark, list(rows), "doc_id bigint, toxic int")


def get_discriminative_words(model):
    return [
        word.decode() for word in model.index.terms[: model.index.telling].to_pylist()
    ]


def make_block_max_index(matrix):
    rows, terms = np.nonzero(matrix)
    return BlockMaxIndex(rows, terms, matrix[rows, terms], matrix.shape[1])


@pytest.mark.parametrize("seed", range(5))
def test_block_max_search_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = (
        rng.integers(1, 4, (3000, 30))
        * (rng.random((3000, 30)) < np.geomspace(0.001, 0.3, 30))
        / 4
    )
    index = make_block_max_index(matrix)
    queries = rng.integers(1, 4, (50, 30)) * (rng.random((50, 30)) < 0.08) / 4
    query_ids, terms = np.nonzero(queries)
    offsets, rows, scores = index.nearest(
        np.searchsorted(query_ids, np.arange(51)), terms, queries[query_ids, terms], 10
    )
    for dot_products, query_slice in zip(
        queries @ matrix.T, map(slice, offsets, offsets[1:]), strict=True
    ):
        top_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[row] > 0
        ]
        assert (rows[query_slice].tolist(), scores[query_slice].tolist()) == (
            top_rows,
            dot_products[top_rows].tolist(),
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = make_block_max_index(np.linspace(0.1, 1, 6400)[:, None])
    read_calls = []
    original_read = index._read
    monkeypatch.setattr(
        index,
        "_read",
        lambda *args: read_calls.append(args[-1]) or original_read(*args),
    )
    assert index.nearest(np.array([0, 1]), np.array([0]), np.array([1.0]), 3)[
        1
    ].tolist() == [6399, 6398, 6397]
    assert len(read_calls) == 1


def test_index_size_scales_with_postings_not_terms_times_blocks():
    ids = np.arange(20_000)
    index = BlockMaxIndex(ids, ids, np.ones(len(ids)), len(ids))
    size = len(pickle.dumps(index))
    assert size < 50 * len(ids)
    assert index.nearest(
        np.array([0, 2]), np.array([7, 19_999]), np.array([0.6, 0.8]), 3
    )[1].tolist() == [19_999, 7]


@pytest.mark.parametrize(
    "settings", [KnnConfig(), KnnConfig(neighbours=5, **NO_WORD_FILTER_OPTIONS)]
)
def test_evidence_and_scores_match_brute_force_knn(spark, settings):
    texts, targets = make_labelled_texts(260)
    docs = make_documents(spark, texts)
    model = fit_toxicity(
        docs, labels(spark, enumerate(targets[:200])), settings=settings
    )
    rows = collect_sorted_by_id(model.score(docs))
    discriminative_words = set(get_discriminative_words(model))

    term_freqs = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    idf = {
        word: 1 + math.log(261 / (1 + doc_freqs[word]))
        for tf in term_freqs[:200]
        for word in tf
    }
    vectors = np.array(
        [
            [tf[word] and (1 + math.log(tf[word])) * idf[word] for word in idf]
            for tf in term_freqs
        ]
    )
    vectors *= [
        1 if word in discriminative_words else settings.background_weight
        for word in idf
    ]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row, similarities in zip(rows, vectors @ vectors[:200].T):
        nearest = np.argsort(-similarities)[: settings.neighbours]
        assert list(map(tuple, row["evidence"])) == [
            (doc_id, targets[doc_id], pytest.approx(similarities[doc_id]))
            for doc_id in nearest
        ]
        vote = (
            similarities[nearest] ** 2
            @ np.array(targets)[nearest]
            / (1 + (similarities[nearest] ** 2).sum())
        )
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-model.intercept - model.slope * vote))
        )


def test_classifies_held_out_documents_using_full_text(spark):
    texts, targets = make_labelled_texts(600)
    texts += [
        None,
        "",
        make_random_text(30_000, 1).replace("w", "v") + " SNORKWIT! BLÄTHERSKITE",
    ]
    docs = make_documents(spark, texts)
    rows = collect_sorted_by_id(
        fit_toxicity(docs, labels(spark, enumerate(targets[:400]))).score(docs)
    )[400:]
    scores = np.array([row["score"] for row in rows])
    expected = np.array(targets[400:] + [0, 0, 1])
    assert ((scores >= 0.3) == expected).all()
    assert abs(scores.mean() - expected.mean()) < 0.02


def test_all_discriminative_words_are_indexed(spark):
    rng = random.Random(7)
    insults = [f"snorkwit{i}" for i in range(600)]
    shuffled_insults = [
        word for _ in range(5) for word in rng.sample(insults, len(insults))
    ]
    texts = [
        " ".join(shuffled_insults[start : start + 10]) for start in range(0, 3000, 10)
    ] + [make_random_text(10, seed) for seed in range(1800)]
    model = fit_toxicity(
        make_documents(spark, texts), labels(spark, enumerate([1] * 300 + [0] * 1800))
    )
    assert (model.index.telling, len(model.index.keys)) == (600, 2100)
    rows = collect_sorted_by_id(
        model.score(make_documents(spark, [*insults, make_random_text(10, 1800)]))
    )
    assert [row["score"] >= 0.3 for row in rows] == [True] * 600 + [False]


def test_classifies_held_out_documents_despite_near_duplicate_training_examples(spark):
    texts, targets = make_labelled_texts(600)
    long_text = make_random_text(900, 1).replace("w", "v")
    docs = make_documents(spark, texts + [f"{long_text} copy{i}" for i in range(300)])
    model = fit_toxicity(
        docs,
        labels(
            spark,
            [*enumerate(targets[:400]), *((doc_id, 1) for doc_id in range(600, 900))],
        ),
    )
    assert [
        int(row["score"] >= 0.3)
        for row in collect_sorted_by_id(model.score(docs))[400:600]
    ] == targets[400:]
    assert set(get_discriminative_words(model)) == {word.lower() for word in INSULTS}


def test_common_word_with_weak_signal_is_not_discriminative(spark):
    texts = [
        f"w{i} {'often' * (i % 8 < 5 or i % 8 == 7)} {'snorkwit' * (i % 8 == 1)}"
        for i in range(800)
    ]
    model = fit_toxicity(
        make_documents(spark, texts),
        labels(spark, [(i, int(1 <= i % 8 <= 5)) for i in range(800)]),
    )
    assert get_discriminative_words(model) == ["snorkwit"]


def test_platt_scaling_recovers_known_parameters():
    votes = np.linspace(0, 1, 11)
    probabilities = 1 / (1 + np.exp(3 - 7 * votes))
    assert fit_platt_scaling(
        votes, 1e6 * probabilities, 1e6 * (1 - probabilities)
    ) == pytest.approx((7, -3), abs=1e-3)


def test_fit_ignores_invalid_labels_averages_conflicts_and_enforces_limits(spark):
    docs = make_documents(
        spark, ["aa", "aa", "bb", "cc", "dd", None, "ee"], [0, 1, 2, 3, None, 5, 6]
    )
    dirty_labels_df = labels(
        spark,
        [
            (0, 1),
            (1, 0),
            (2, 1),
            (2, 1),
            (3, None),
            (3, 7),
            (None, 1),
            (5, 1),
            (6, 0),
            (99, 1),
        ],
    )
    index = fit_toxicity(
        docs, dirty_labels_df, settings=KnnConfig(**NO_WORD_FILTER_OPTIONS)
    ).index
    assert dict(zip(index.keys.to_pylist(), index.labels)) == {0: 0.5, 2: 1, 6: 0}
    assert (
        len(
            fit_toxicity(
                docs,
                dirty_labels_df,
                settings=KnnConfig(max_examples=2, **NO_WORD_FILTER_OPTIONS),
            ).index.keys
        )
        <= 2
    )
    with pytest.raises(ValueError, match="3 postings"):
        fit_toxicity(docs, dirty_labels_df, settings=KnnConfig(max_postings=2))


def test_score_defaults_to_half_without_training_examples(spark):
    docs = make_documents(spark, ["some text", None])
    assert [
        (row.score, row.evidence)
        for row in fit_toxicity(docs, labels(spark, [])).score(docs).collect()
    ] == [
        (0.5, []),
        (0.5, []),
    ]


def test_index_build_peak_memory_is_under_twice_index_size():
    rng = np.random.default_rng(0)
    rows, terms = np.nonzero(rng.random((20_000, 300)) < np.geomspace(0.005, 0.5, 300))
    rows, weights = rows.copy(), rng.random(len(rows))
    tracemalloc.start()
    try:
        index = BlockMaxIndex(rows, terms, weights, 300)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * len(pickle.dumps(index))
