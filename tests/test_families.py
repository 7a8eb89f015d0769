"""Tests for each model family's class weights, model size, decision boundary and reproducibility."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import numpy as np
import pytest

from millwright.models.examples import Examples
from millwright.models.families import MODEL_FAMILIES
from millwright.models.scorers import FourierMap
from millwright.operators.frames import create_small_df
from millwright.session import build_session
from tests.support import roc_auc, values

UNIFORM_SQL_TEMPLATE = "pmod(xxhash64(id, {}), 10000) / 5000 - 1"


def points(spark, label_expr, count=600, width=2):
    """Generate labelled points uniformly over a hypercube, deterministically across sessions."""
    df = spark.range(count).selectExpr(
        "id", *(f"{UNIFORM_SQL_TEMPLATE.format(i)} AS x{i}" for i in range(width))
    )
    return df.selectExpr("*", f"int({label_expr}) AS label")


def fit_model(rows, family, **settings):
    return MODEL_FAMILIES[family].fit(
        Examples.of(rows, "id", rows.columns[1:-1]).stored(), settings
    )


def predict_tree_probabilities(spark):
    df = points(
        spark,
        f"x0 * x1 + ({UNIFORM_SQL_TEMPLATE.format(-1)}) / 2 > 0.4",
        count=20_000,
        width=16,
    )
    models = [
        fit_model(df, "random_forest", trees=8, max_depth=6),
        fit_model(df, "weighted_boosting", trees=4),
    ]
    return [
        values(model.predict(df.where("id < 500")), "failure_probability", "id")
        for model in models
    ]


def tree_probabilities_on_one_core(folder):
    return predict_tree_probabilities(
        build_session("local[1]", {"spark.checkpoint.dir": folder})
    )


def test_seeded_trees_are_reproducible_across_core_counts(spark, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        single_core_future = pool.submit(tree_probabilities_on_one_core, str(tmp_path))
        np.testing.assert_allclose(
            predict_tree_probabilities(spark),
            single_core_future.result(),
            rtol=0,
            atol=1e-12,
        )


@pytest.mark.parametrize(
    ("family", "settings", "separates"),
    [
        ("linear_svm", {}, False),
        ("kernel_svm", {}, True),
        ("random_forest", {"trees": 20}, True),
        ("gradient_boosting", {"trees": 8, "max_depth": 5}, True),
    ],
)
def test_only_nonlinear_families_learn_circular_boundary(
    spark, family, settings, separates
):
    df = points(spark, "x0 * x0 + x1 * x1 < 0.3")
    scored_pdf = (
        fit_model(df.where("id < 400"), family, **settings)
        .predict(df.where("id >= 400"))
        .toPandas()
    )
    auc = roc_auc(scored_pdf["label"], scored_pdf["failure_probability"])
    assert auc > 0.95 if separates else auc < 0.65


@pytest.mark.parametrize(
    ("family", "balanced"),
    [
        ("random_forest", True),
        ("weighted_boosting", True),
        ("gradient_boosting", False),
    ],
)
def test_class_weights_and_tree_counts(spark, family, balanced):
    df = spark.range(4000).selectExpr("id", "id % 2 AS noise", "int(id < 400) AS label")
    model = fit_model(df, family, trees=5)
    mean_probability = np.mean(
        values(model.predict(df.where("id < 2")), "failure_probability", "id")
    )
    assert (
        mean_probability == pytest.approx(0.5, abs=0.03)
        if balanced
        else mean_probability < 0.2
    )
    assert model.node_table(spark).where("depth = 0").count() == 5
    assert MODEL_FAMILIES[family].defaults["trees"] == (
        300 if family == "weighted_boosting" else 200
    )
    assert Examples.of(df, "id", ["noise"]).positive_weights() == {0: 1, 1: 9}


@pytest.mark.parametrize("leaves", [31, 63])
def test_leaf_limited_trees_can_reach_max_leaves(spark, leaves):
    df = points(
        spark, f"x0 + x1 + 3 * ({UNIFORM_SQL_TEMPLATE.format(-1)}) > 0", count=5000
    )
    tree = fit_model(df, "leaf_limited_boosting", trees=1, max_leaves=leaves).nodes
    assert tree["feature"].null_count == leaves and max(tree["depth"].to_pylist()) > 6


def test_logs_non_convergence_at_iteration_limit(spark, caplog):
    df = points(spark, f"x0 + ({UNIFORM_SQL_TEMPLATE.format(-1)}) / 2 > 0.5")
    fit_model(df, "linear_svm")
    assert "did not converge" not in caplog.text
    fit_model(df, "linear_svm", iterations=2)
    assert "LinearSvm did not converge in 2 iterations" in caplog.text


@pytest.mark.parametrize("error", [0.1, 0.03])
def test_fourier_features_approximate_rbf_kernel_within_error_bound(spark, error):
    x = np.random.default_rng(0).normal(size=(200, 8))
    df = create_small_df(
        spark, list(enumerate(x.tolist())), "id int, vector array<double>"
    )
    feature_map = FourierMap.of_radial_kernel(np.full(8, 1 / 8), error, seed=42)
    features = np.array(
        values(df.withColumn("waves", feature_map.apply("vector")), "waves", "id")
    )
    residuals = features @ features.T - np.exp(
        -np.square(x[:, None] - x).sum(axis=2) / 8
    )
    assert (
        np.sqrt(np.square(residuals).mean()) < error
        and np.abs(residuals).max() < 4.5 * error
    )
