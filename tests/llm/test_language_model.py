import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from millwright.llm import hmm, language_model
from millwright.llm.hmm import HiddenMarkovModel
from millwright.llm.language_model import TrainingConfig, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)

END = None


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def make_sentences(seed, num_sentences=15):
    """Generate random sentences with a fixed subject-verb-object word order."""
    rng = random.Random(seed)
    return " ".join(
        f"{prefix}{rng.randrange(4)}"
        for _ in range(num_sentences)
        for prefix in ("who", "does", "what")
    )


def get_word_emissions(model):
    vocabulary = (
        model.words()
        .filter(f"count >= {model.core.training.min_count}")
        .toArrow()
        .sort_by("word")
    )
    return dict(
        zip(
            vocabulary["word"].to_pylist(),
            np.array(vocabulary["emissions"].to_pylist()),
        )
    )


def get_core_without_vocabulary(model):
    return model.core.with_words(np.zeros((0, model.core.training.states)))


def reference_expected_counts(model, sequence):
    """Compute a sequence's expected counts and log10 likelihood in a single forward-backward pass."""
    num_states = len(model.start)
    forwards = []
    scales = []
    prior = model.start
    for symbol in sequence:
        scales.append(prior @ model.emissions[symbol])
        forwards.append(prior * model.emissions[symbol] / scales[-1])
        prior = forwards[-1] @ model.transitions
    counts = np.zeros((1 + num_states + len(model.emissions), num_states))
    backward = np.ones(num_states)
    for t in reversed(range(len(sequence))):
        counts[1 + num_states + sequence[t]] += forwards[t] * backward
        if t:
            weighted_backward = model.emissions[sequence[t]] * backward / scales[t]
            counts[1 : 1 + num_states] += (
                np.outer(forwards[t - 1], weighted_backward) * model.transitions
            )
            backward = model.transitions @ weighted_backward
    counts[0] = forwards[0] * backward
    return counts, np.log10(scales).sum()


@pytest.mark.parametrize("stretch", [1, 2, 512])
def test_forward_backward_matches_brute_force_path_enumeration(stretch):
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(10).uniform(1, 50, (1 + 3 + 4, 3))
    )
    symbols = np.array([2, 0, 1, 3, 3, 0, 1, 1, 2])
    bounds = np.array([0, 1, 6, 9])
    likelihoods, counts = [], np.zeros((8, 3))
    for start, end in pairwise(bounds):
        sequence = symbols[start:end]
        weighted_counts = np.zeros((8, 3))
        for path in map(list, product(range(3), repeat=len(sequence))):
            probs = [
                model.start[path[0]],
                *model.transitions[path[:-1], path[1:]],
                *model.emissions[sequence, path],
            ]
            np.add.at(
                weighted_counts,
                ([0, *(1 + np.array(path[:-1])), *(4 + sequence)], path + path),
                math.prod(probs),
            )
        likelihoods.append(weighted_counts[0].sum())
        counts += weighted_counts / likelihoods[-1]
    np.testing.assert_allclose(
        model.log10_likelihoods(symbols, bounds, stretch), np.log10(likelihoods)
    )
    np.testing.assert_allclose(
        model.expected_counts(symbols, bounds, stretch)[0], counts
    )


@pytest.mark.parametrize("stretch", [1, 7, 512, 5000])
def test_long_sequence_counts_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(hmm, "SYMBOLS_AT_ONCE", 700)
    rng = np.random.default_rng(3)
    sticky_counts = np.vstack(
        [np.ones(4), 1 + 5000 * np.eye(4), rng.uniform(1, 3, (30, 4))]
    )
    model = HiddenMarkovModel.from_counts(sticky_counts, np.full(4, 1e13), 10**9)
    bounds = np.array([0, 2000, 2001, 2513, 3100])
    symbols = rng.integers(0, 30, bounds[-1])
    counts, likelihoods = zip(
        *(
            reference_expected_counts(model, symbols[start:end])
            for start, end in pairwise(bounds)
        )
    )
    actual_counts, actual_likelihood = model.expected_counts(symbols, bounds, stretch)
    np.testing.assert_allclose(actual_counts, sum(counts))
    np.testing.assert_allclose(
        model.log10_likelihoods(symbols, bounds, stretch), likelihoods
    )
    assert actual_likelihood == pytest.approx(sum(likelihoods))


@pytest.mark.parametrize(("precision", "error"), [("float64", 1e-9), ("float32", 1e-6)])
def test_multi_block_iteration_matches_reference_baum_welch(spark, precision, error):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(2000, 1, 900),
        *(make_random_text(70, seed, 900) for seed in range(2, 30)),
    ]
    configs = (
        TrainingConfig(
            states=3,
            iterations=n,
            precision=precision,
            block_bytes=4000,
            stretch_tokens=50,
        )
        for n in (0, 1)
    )
    initial, trained = (
        fit_language_model(make_documents(spark, texts), training=config)
        for config in configs
    )
    word_emissions = get_word_emissions(initial)
    core = get_core_without_vocabulary(initial)
    full_model = HiddenMarkovModel(
        core.start,
        core.transitions,
        np.vstack([core.emissions, *word_emissions.values()]),
    )
    symbols = {
        word: i for i, word in enumerate(word_emissions, language_model.FIRST_WORD)
    } | {END: language_model.END}
    sequences = [
        [symbols.get(token, language_model.RARE) for token in tokens(text)]
        for text in texts
    ]
    counts, likelihoods = zip(
        *(reference_expected_counts(full_model, sequence) for sequence in sequences)
    )

    expected = HiddenMarkovModel.from_counts(sum(counts))
    actual = get_core_without_vocabulary(trained)
    np.testing.assert_allclose(full_model.emissions.sum(axis=0), 1, error)
    np.testing.assert_allclose(
        [actual.start, *actual.transitions],
        [expected.start, *expected.transitions],
        error,
    )
    np.testing.assert_allclose(
        [*actual.emissions, *get_word_emissions(trained).values()],
        expected.emissions,
        error,
    )
    assert trained.buckets > 10 and trained.likelihoods == pytest.approx(
        [sum(likelihoods) / sum(map(len, sequences))]
    )


def test_frequent_words_have_distinct_emissions_in_large_vocabulary(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 500))
        for start in range(0, 70_000, 500)
    ] * 3
    model = fit_language_model(
        make_documents(spark, texts),
        training=TrainingConfig(iterations=9, tolerance=1.0),
    )
    emissions = np.array(list(get_word_emissions(model).values()))
    assert len(emissions) == len(np.unique(emissions, axis=0)) == 70_000
    assert len(model.likelihoods) == 2 and model.likelihoods[0] < model.likelihoods[1]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("block_bytes", [2000, 2**20])
def test_scores_match_reference_unigram_and_forward_algorithm(spark, block_bytes):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(80, seed, 300).upper() for seed in range(20)),
        "twice",
        "twice",
    ]
    texts = [*train_texts, "never seen", "éé Éé", make_random_text(20_000, 1, 400)]
    config = TrainingConfig(states=3, iterations=1, block_bytes=block_bytes)
    model = fit_language_model(make_documents(spark, train_texts), training=config)
    counts = Counter(token for text in train_texts for token in tokens(text))
    core = get_core_without_vocabulary(model)
    emissions = get_word_emissions(model) | {END: core.emissions[language_model.END]}
    rare_counts = [count for word, count in counts.items() if word not in emissions]

    for text, row in zip(
        texts,
        collect_sorted_by_id(model.score(make_documents(spark, texts))),
        strict=True,
    ):
        doc_tokens = tokens(text)
        prior, score = core.start, 0.0
        for token in doc_tokens:
            forward = prior * emissions.get(token, core.emissions[language_model.RARE])
            prob_given_symbol = (
                1
                if token in emissions
                else (counts[token] + 0.1)
                / (sum(rare_counts) + 0.1 * (len(rare_counts) + 1))
            )
            score += math.log10(forward.sum() * prob_given_symbol)
            prior = forward @ core.transitions / forward.sum()
        unigram_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in doc_tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert (row.train_tokens, row.base_score, row.score) == pytest.approx(
            (counts.total(), unigram_score, score), rel=1e-9
        )


def test_training_learns_word_order_and_is_independent_of_partitioning(spark):
    train_df = make_documents(spark, [make_sentences(seed) for seed in range(60)])
    config = TrainingConfig(states=6, iterations=14)
    model = fit_language_model(train_df, training=config)
    held_out = make_sentences(1000, 100)
    ordered_row, reversed_row = collect_sorted_by_id(
        model.score(
            make_documents(spark, [held_out, " ".join(reversed(held_out.split()))])
        )
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        reversed_row.score
        < ordered_row.base_score
        < ordered_row.score - 0.1 * ordered_row.n_tokens
    )

    single_iter_config = TrainingConfig(iterations=1, precision="float64")
    single_partition, multi_partition = (
        fit_language_model(train_df.repartition(n), training=single_iter_config)
        for n in (1, 5)
    )
    np.testing.assert_allclose(
        *(
            list(get_word_emissions(fitted).values())
            for fitted in (single_partition, multi_partition)
        )
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    row = (
        fit_language_model(make_documents(spark, []))
        .score(make_documents(spark, ["two words"]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.score) == pytest.approx((0, 3 * math.log10(0.5)))
