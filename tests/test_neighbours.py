"""Tests for nearest neighbours and oversampling against a brute-force pairwise search."""

import uuid

import numpy as np
import pytest
from millwright.operators.oversampling import Oversampling
from millwright.queries import preparation
from millwright.queries.preparation_sql import MODEL_MATRIX
from tests import plant
from tests.support import assert_same_table, run_sql, write_tables


def find_exact_neighbours(points, k):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def make_edge_case_points(count=6000):
    """Generate a Gaussian cluster, a grid with ties, extreme outliers and one point repeated in a third of the rows."""
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=(count // 2, 5)) * [900, 40, 10, 5, 1]
    grid = rng.integers(0, 4, (count // 6, 5)) + 3000.0
    return rng.permutation(
        np.vstack([cluster, grid, cluster[:4] * 1e4, np.ones((count // 3, 5))])
    )


@pytest.fixture
def samples(spark, tmp_path):
    folder = write_tables(tmp_path / "forwards", training_samples=plant.make_samples())
    train = (
        run_sql(MODEL_MATRIX, folder)
        .to_pandas()
        .query("split == 'train'")
        .set_index("sample_id")
        .sort_index()
    )
    return (
        folder,
        train.query("label == 1")[plant.SAMPLE_FEATURES],
        (train["label"] == 0).sum(),
    )


def test_synthetic_rows_interpolate_between_exact_neighbours(spark, samples, tmp_path):
    folder, minority, majority_count = samples
    synthetic = preparation.oversample_minority(spark, folder).toArrow()
    df = synthetic.to_pandas()
    assert sorted(df["synthetic_no"]) == list(
        range(1, majority_count // 5 - len(minority) + 1)
    )
    assert set(df["label"]) == {1} and df["gap"].between(0, 1, "left").all()

    nearest = dict(
        zip(
            minority.index,
            minority.index.to_numpy()[find_exact_neighbours(minority.to_numpy(), 5)[0]],
        )
    )
    assert all(row.neighbour_id in nearest[row.base_id] for row in df.itertuples())
    start, end = (
        minority.loc[df[id_col]].to_numpy() for id_col in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        df[plant.SAMPLE_FEATURES], start + df[["gap"]].to_numpy() * (end - start)
    )

    reversed_folder = write_tables(
        tmp_path / "backwards", training_samples=plant.make_samples()[::-1]
    )
    assert_same_table(
        preparation.oversample_minority(spark, reversed_folder), synthetic, tolerance=0
    )


def test_neighbours_come_from_minority_class_training_rows(spark, samples):
    folder, minority, _ = samples
    actual = (
        preparation.approx_minority_neighbours(spark, folder)
        .toPandas()
        .sort_values(["sample_id", "neighbour_no"])
    )
    assert (
        set(actual["sample_id"]) == set(minority.index) >= set(actual["neighbour_id"])
    )
    np.testing.assert_allclose(
        actual["distance"], find_exact_neighbours(minority.to_numpy(), 5)[1].ravel()
    )


@pytest.mark.parametrize(
    ("counts", "added"),
    [
        ({0: 104, 1: 6}, 14),
        ({0: 6, 1: 100}, 14),
        ({0: 100, 1: 5}, 0),
        ({0: 100, 1: 30}, 0),
    ],
)
def test_oversampling_requires_class_imbalance_and_enough_minority_rows(counts, added):
    assert Oversampling().rows_to_add(counts) == added
