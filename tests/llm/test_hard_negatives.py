"""Test hard negative mining against a brute-force Python reference that scores and sorts all pairs."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm.hard_negatives import (
    MAX_SCORE,
    MiningConfig,
    _packed,
    _generate_triplets,
    mine_hard_negatives,
)
from millwright.operators.frames import create_small_df

LONGS = st.integers(-MAX_SCORE, MAX_SCORE)


def brute_force_triplets(rows, is_anchor, mining=MiningConfig()):
    def clamp(value):
        return max(-MAX_SCORE, min(MAX_SCORE, value))

    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    points = {
        key: (label, [math.floor(clamp(mining.scale * x)) for x in vector])
        for key, vector, label in sorted(
            valid_rows, key=lambda row: (str(row[2]), row[1]), reverse=True
        )
    }
    triplets = []
    for anchor in filter(is_anchor, points):
        anchor_label, anchor_vector = points[anchor]
        scores = {
            key: clamp(sum(a * b for a, b in zip(anchor_vector, vector)))
            for key, (_, vector) in points.items()
        }
        ranked = sorted(points, key=lambda key: (-scores[key], key))
        for positive in [
            key for key in ranked if key != anchor and points[key][0] == anchor_label
        ][: mining.positives]:
            lower, upper = (
                mining.min_percent * scores[positive],
                mining.max_percent * scores[positive],
            )
            negatives = [
                key
                for key in ranked
                if points[key][0] != anchor_label
                and lower <= 100 * scores[key] <= upper
            ]
            for rank, negative in enumerate(negatives[: mining.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(spark, rows, mining=MiningConfig(), anchor_stride=5):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(3)
    df = df.withColumns(
        {
            name: F.lit("mine")
            for name in ("id", "vector", "point", "is_anchor", "score", "rank")
        }
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                df, F.col("vec_id") % anchor_stride == 0, mining=mining
            ).collect(),
        )
    )


def make_random_rows(num_rows, sample_component, seed=0):
    """Generate random embedding rows with skewed labels: about half share one label."""
    rng = random.Random(seed)
    vec_ids = rng.sample(range(-num_rows, num_rows), num_rows)
    return [
        (vec_id, [sample_component(rng) for _ in range(4)], max(0, rng.randint(-4, 5)))
        for vec_id in vec_ids
    ]


@pytest.mark.parametrize("block_rows", [8192, 16])
def test_triplets_match_brute_force_at_any_block_size(spark, block_rows):
    rows = make_random_rows(200, lambda rng: rng.gauss(0, 0.3))
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0)
    assert (
        len(expected) > 400
        and collect_mined_triplets(spark, rows, MiningConfig(block_rows=block_rows))
        == expected
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(scale=1),
        MiningConfig(2, 7, min_percent=0, max_percent=100, scale=1),
    ],
)
def test_breaks_ties_by_smallest_id_including_zero_scores(spark, mining):
    rows = make_random_rows(
        150, lambda rng: float(rng.choice([-1, 0, 0, 1, 2])), seed=1
    ) + [(1000, [0.0] * 4, 3)]
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0, mining)
    assert any(
        positive_score == 0 and negative < positive
        for _, positive, _, negative, positive_score, _ in expected
    )
    assert (
        collect_mined_triplets(spark, rows, replace(mining, block_rows=40)) == expected
    )


def test_triplets_match_hand_computed_example(spark):
    points = {
        0: (1, 0),
        1: (100, 0),
        2: (-5, 0),
        3: (96, 1),
        4: (95, 2),
        6: (50, 1),
        7: (49, 1),
    }
    rows = [(vec_id, [value + 0.5], label) for vec_id, (value, label) in points.items()]
    assert collect_mined_triplets(spark, rows, MiningConfig(scale=1)) == [
        (0, 1, 1, 4, 100, 95),
        (0, 1, 2, 6, 100, 50),
    ]


def test_handles_invalid_ragged_extreme_and_duplicate_rows(spark):
    invalid = [
        (None, [1.0], 1),
        (100, None, 1),
        (105, [1.0], None),
        (110, [1.0, None], 1),
        (115, [math.nan], 0),
    ]
    ragged = [
        (120, [], 0),
        (121, [0.5], 1),
        (125, [0.3] * 9, 1),
        (126, [math.inf, 1.0], 2),
        (130, [1.0] * 4, 77),
    ]
    extreme = [
        (135, [1e6 + 0.1, 3.0], 0),
        (136, [9e5 + 0.3, 1.0], 0),
        (137, [7e5 + 0.7, 5.0], 1),
        (140, [1e308, -1e9], 1),
    ]
    duplicates = [(145, [0.4] * 4, 2), (145, [0.1] * 4, 1), (145, [0.1] * 4, 1)]
    rows = (
        make_random_rows(60, lambda rng: rng.gauss(0, 0.3))
        + invalid
        + ragged
        + extreme
        + duplicates
    )
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0)
    assert any(2**53 < row[4] < MAX_SCORE for row in expected)
    assert collect_mined_triplets(spark, rows, MiningConfig(block_rows=30)) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)], [(0, [], 0), (1, [], 0)]]
)
def test_too_few_rows_produce_no_triplets(spark, rows):
    assert collect_mined_triplets(spark, rows) == []


@given(st.lists(st.tuples(LONGS, LONGS, st.booleans(), LONGS), min_size=2, max_size=6))
def test_packed_keys_preserve_sort_order(pairs):
    def pack_key(pair):
        return _packed(*(np.array([value]) for value in pair))

    assert sorted(pairs, key=pack_key) == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:])
    )


@given(LONGS)
def test_window_bounds_are_exact_for_any_score(score):
    lower, upper = MiningConfig().window(np.array([score]))
    assert (lower[0], upper[0]) == (-(-50 * score // 100), 95 * score // 100)


def test_triplets_are_generated_lazily_within_an_anchor():
    def generate_keys():
        yield from (
            _packed(*map(np.atleast_1d, pair))
            for pair in [(0, 100, False, 1), (0, 90, True, 2)]
        )
        raise AssertionError("Read too far")

    assert next(_generate_triplets(MiningConfig(), generate_keys())) == (
        0,
        1,
        1,
        2,
        100,
        90,
    )
