"""Tests for model fits against exact reference solutions, holdout performance and the model registry."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millwright.cli import main
from millwright.models.examples import Examples
from millwright.models.families import MODEL_FAMILIES
from millwright.models.registry import NoSuchModel, Registry, UnreadableModel
from millwright.models.scorers import IDENTITY_CALIBRATION, LinearModel
from millwright.models.trees.subtrees import Growth
from millwright.operators.frames import create_small_df
from millwright.operators.splitting import select_split
from millwright.queries import training
from millwright.queries.inputs import load_feature_matrix
from millwright.queries.preparation_sql import MODEL_MATRIX
from tests import plant
from tests.plant import INF, NAN, SAMPLE_FEATURES
from tests.support import (
    assert_same_table,
    timestamp_at,
    average_precision,
    list_queries,
    roc_auc,
    run_queries,
    run_sql,
    values,
    write_tables,
)
from tests.tree_rules import (
    assert_best_first_growth,
    assert_exact_boosting,
    assert_valid_forest_splits,
)


@pytest.fixture(scope="module")
def train(samples_folder):
    return (
        run_sql(MODEL_MATRIX, samples_folder)
        .to_pandas()
        .query("split == 'train'")
        .sort_values("sample_id")
    )


@pytest.fixture(scope="module")
def holdout(samples_folder):
    return (
        run_sql(MODEL_MATRIX, samples_folder)
        .to_pandas()
        .query("split == 'test'")
        .sort_values("sample_id")
    )


@pytest.fixture(scope="module")
def result(training_runs):
    return lambda query: training_runs.result()[query].result().to_pandas()


def fit_reference_logistic(df, c, features=SAMPLE_FEATURES):
    """Fit logistic regression with Newton's method and return the weights, with the intercept last."""
    x = np.c_[df[features], np.ones(len(df))]
    y = df["label"].to_numpy()
    sample_weights = c * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * len(features) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = penalty + x.T @ (x * (sample_weights * p * (1 - p))[:, None])
        weights -= np.linalg.solve(
            hessian, penalty @ weights + x.T @ (sample_weights * (p - y))
        )
    return weights


def predict_probabilities(df, weights):
    return 1 / (
        1 + np.exp(-df[SAMPLE_FEATURES].to_numpy() @ weights[:-1] - weights[-1])
    )


def assert_holdout_performance(scored, holdout):
    scored = scored.sort_values("sample_id")
    assert (
        scored[["sample_id", "label"]].to_numpy().tolist()
        == holdout[["sample_id", "label"]].to_numpy().tolist()
    )
    assert scored["failure_probability"].between(0, 1).all()
    assert (scored["predicted_failure"] == (scored["failure_probability"] >= 0.5)).all()
    vibration_auc = roc_auc(holdout["label"], holdout["vibration"])
    assert roc_auc(scored["label"], scored["failure_probability"]) > max(
        0.85, vibration_auc
    )


@pytest.mark.parametrize(
    "query",
    [query for query in list_queries(training) if query.__name__.startswith("fit_")],
)
def test_every_model_family_learns_synthetic_signal(result, holdout, query):
    assert_holdout_performance(result(query), holdout)


def test_logistic_regression_matches_reference_fit(result, train, holdout):
    actual = result(training.fit_logistic_regression).sort_values("sample_id")
    expected = predict_probabilities(holdout, fit_reference_logistic(train, 1))
    np.testing.assert_allclose(actual["failure_probability"], expected, rtol=1e-3)


def test_logistic_regression_converges_in_few_jobs_with_many_collinear_features(spark):
    rng = np.random.default_rng(0)
    latent_factors = rng.normal(size=(500, 30)) * np.geomspace(3, 1e-7, 30)
    features = [f"x{i}" for i in range(40)]
    df = pd.DataFrame(
        latent_factors @ rng.normal(size=(30, 40)), columns=features
    ).assign(x0=0.0)
    df["label"] = (
        latent_factors[:, 0] + 4 * latent_factors[:, 4] + rng.normal(size=500) > 3
    ).astype(int)
    examples = Examples.of(
        spark.createDataFrame(pa.table(df.reset_index())), "index", features
    ).stored()

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "wide fit")
    model = MODEL_FAMILIES["logistic_regression"].fit(examples)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    np.testing.assert_allclose(
        [*model.weights, model.intercept],
        fit_reference_logistic(df, 1, features),
        atol=1e-4,
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("wide fit")) < 100


def test_svm_probabilities_increase_with_margin(result):
    assert (
        result(training.fit_linear_svm)
        .sort_values("margin")["failure_probability"]
        .is_monotonic_increasing
    )


def test_grid_search_matches_reference_fit_on_every_fold(result, train):
    per_label = train.groupby("label")["label"]
    fold_no = per_label.cumcount() * 5 // per_label.transform("size") + 1
    actual = result(training.grid_search)
    assert len(actual) == 15
    for row in actual.itertuples():
        held_out = train[fold_no == row.fold_no]
        scores = predict_probabilities(
            held_out, fit_reference_logistic(train[fold_no != row.fold_no], row.c)
        )
        assert (row.held_out_rows, row.held_out_positives) == (
            len(held_out),
            held_out["label"].sum(),
        )
        assert row.avg_precision == pytest.approx(
            average_precision(held_out["label"], scores), rel=1e-3
        )
    assert set(actual[actual["is_best"]]["c"]) == {
        actual.groupby("c")["avg_precision"].mean().idxmax()
    }


def test_importances_are_normalised_for_forests_and_coefficients_for_linear_models(
    result, train
):
    ranked = result(training.feature_importance).sort_values("ranking")
    importances = ranked.set_index(["model_name", "feature"])["importance"]
    forest = importances["random_forest"]
    linear = importances["logistic_regression"]
    assert forest.sum() == pytest.approx(1) and set(forest.index[:3]) == {
        "temperature",
        "oil_level",
        "pressure",
    }
    assert forest.is_monotonic_decreasing and linear.is_monotonic_decreasing
    np.testing.assert_allclose(
        linear[SAMPLE_FEATURES], fit_reference_logistic(train, 1)[:-1], rtol=1e-3
    )


def test_reloaded_models_return_same_predictions(result, holdout):
    actual = result(training.model_save_reload)
    assert len(actual) == 2 * len(holdout) and set(actual["feature_names"]) == {
        ",".join(SAMPLE_FEATURES)
    }
    np.testing.assert_allclose(
        actual["probability_after"], actual["probability_before"], rtol=0, atol=1e-12
    )


def test_best_family_has_highest_average_precision(result, holdout):
    actual = result(training.train_and_evaluate)
    assert set(actual["model_name"]) == {
        "logistic_regression",
        "linear_svm",
        "random_forest",
    }
    for _, scored in actual.groupby("model_name"):
        assert_holdout_performance(scored, holdout)
        np.testing.assert_allclose(
            scored["auc"], roc_auc(scored["label"], scored["failure_probability"])
        )
        np.testing.assert_allclose(
            scored["pr_auc"],
            average_precision(scored["label"], scored["failure_probability"]),
        )
    assert set(actual[actual["is_best"]]["model_name"]) == {
        actual.groupby("model_name")["pr_auc"].max().idxmax()
    }


def test_oversampled_training_reports_synthetic_row_count(result, train, holdout):
    actual = result(training.train_with_oversampling)
    counts = train["label"].value_counts()
    assert_holdout_performance(actual, holdout)
    assert (actual["train_rows"][0], actual["synthetic_rows"][0]) == (
        len(train),
        counts[0] // 5 - counts[1],
    )


def test_published_trees_have_exact_splits_and_newton_leaf_values(result, train):
    nodes = result(training.publish_boosted_trees)
    assert set(nodes["tree_no"]) == set(range(1, 201))
    assert_exact_boosting(nodes, train, SAMPLE_FEATURES)


def test_leafwise_trees_grow_best_first(result, train):
    nodes = result(training.train_leafwise_boosting)
    thresholds = nodes.groupby("feature")["split_value"].unique()
    assert nodes["tree_no"].nunique() == 300 and thresholds.map(len).max() < 255
    assert_best_first_growth(nodes, train, thresholds.to_dict())


def test_full_forest_splits_every_eligible_node(result, train):
    nodes = result(training.grow_full_forest)
    strategy = Growth(42, 8, (1, 1), None, 5)
    assert set(nodes["tree_no"]) == set(range(1, 201))
    assert_valid_forest_splits(
        nodes,
        train,
        SAMPLE_FEATURES,
        lambda tree_no: strategy.draws(tree_no, train["sample_id"].to_numpy()),
        5,
    )


def test_weekly_backtest_matches_point_in_time_reference_fit(result, train, holdout):
    df = pd.concat([train, holdout]).merge(
        pd.DataFrame(plant.make_samples())[["sample_id", "sample_time"]]
    )
    actual = result(training.backtest_retraining).sort_values("sample_id")
    frozen_weights = None
    for days in (7, 14):
        history = df[df["sample_time"] < timestamp_at(days=days - 1)]
        week = df[
            df["sample_time"].between(
                timestamp_at(days=days), timestamp_at(days=days + 7), "left"
            )
        ].sort_values("sample_id")
        scored = actual[actual["week_start"] == timestamp_at(days=days).date()]
        weights = fit_reference_logistic(history, 1)
        frozen_weights = weights if frozen_weights is None else frozen_weights
        assert scored["sample_id"].tolist() == week["sample_id"].tolist() and set(
            scored["train_rows"]
        ) == {len(history)}
        for prefix, auc_col, ref_weights in [
            ("failure", "pr_auc", weights),
            ("frozen", "frozen_pr_auc", frozen_weights),
        ]:
            np.testing.assert_allclose(
                scored[f"{prefix}_probability"],
                predict_probabilities(week, ref_weights),
                rtol=1e-4,
            )
            np.testing.assert_allclose(
                scored[auc_col],
                average_precision(scored["label"], scored[f"{prefix}_probability"]),
            )
    assert actual["week_start"].nunique() == 2


def test_backtest_accepts_custom_family_period_and_delay(
    spark, samples_folder, tmp_path
):
    options = '--family gradient_boosting --settings {"trees":2} --period-days 3.5 --delay-hours 90'.split()
    main(
        [
            "backtest",
            f"{samples_folder}/training_samples.parquet",
            str(tmp_path),
            *options,
        ]
    )
    report = (
        spark.read.parquet(str(tmp_path / "backtest_report.parquet"))
        .orderBy("period_start")
        .collect()
    )
    assert [row.period_start for row in report] == [
        timestamp_at(days=days) for days in (7, 10.5, 14)
    ]
    times = [row["sample_time"] for row in plant.make_samples() if row["sample_time"]]
    expected_train_rows = [
        sum(time < timestamp_at(-90, days=days) for time in times)
        for days in (7, 10.5, 14)
    ]
    assert [row.train_rows for row in report] == expected_train_rows
    assert (
        report[0].auc == report[0].frozen_auc and report[1].auc != report[1].frozen_auc
    )


def test_published_trees_are_served_from_the_shared_tables(
    spark, samples_folder, tmp_path
):
    data_path = f"{samples_folder}/training_samples.parquet"
    options = [
        "--test",
        data_path,
        "--family",
        "leaf_limited_boosting",
        "--settings",
        '{"trees": 2}',
    ]
    for publish_args in ([], ["--publish"]):
        main(["fit", data_path, str(tmp_path), *options, *publish_args])
    unpublished, published = (
        Registry(spark, str(tmp_path)).entries().orderBy("model_id").collect()
    )
    assert (published.model_name, json.loads(published.settings)["trees"]) == (
        "boosted_trees",
        2,
    )
    assert (
        published.evaluation == pytest.approx(unpublished.evaluation)
        and published.evaluation.auc > 0.85
    )
    nodes = spark.read.parquet(str(tmp_path / "model_tree_nodes.parquet"))
    assert nodes.columns == [
        "model_id",
        "tree_no",
        "node_no",
        "feature",
        "split_value",
        "leaf_value",
    ]
    with pytest.raises(ValueError, match="Only boosted trees"):
        main(["fit", data_path, str(tmp_path), "--test", data_path, "--publish"])


def test_single_class_training_returns_no_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        training_samples=[
            row | {"failure_within_24h": 0} for row in plant.make_samples(40)
        ],
    )
    assert {
        future.result().num_rows
        for future in run_queries(spark, folder, list_queries(training)).values()
    } == {0}


def test_default_grids_cover_every_combination():
    sizes = {name: len(family.candidates()) for name, family in MODEL_FAMILIES.items()}
    assert (
        sum(sizes.values()),
        sizes["random_forest"],
        sizes["weighted_boosting"],
    ) == (37, 6, 16)
    assert all(
        set(family.grid) <= set(family.defaults) for family in MODEL_FAMILIES.values()
    )


@pytest.mark.parametrize(
    ("family", "settings"),
    [
        ("linear_svm", {"iterations": 3}),
        ("kernel_svm", {"iterations": 3, "kernel_error": 0.05}),
        ("leaf_limited_boosting", {"trees": 2}),
        ("random_forest", {"trees": 3, "max_depth": None, "min_samples_split": 5}),
    ],
)
def test_every_model_type_round_trips_through_registry(
    spark, samples_folder, tmp_path, family, settings
):
    matrix, features = load_feature_matrix(spark, samples_folder)
    model = MODEL_FAMILIES[family].fit(
        Examples.of(select_split(matrix, "train"), "sample_id", features).stored(),
        settings,
    )
    Registry(spark, str(tmp_path)).save(family, model, settings)
    assert_same_table(
        Registry(spark, str(tmp_path)).choose().model.predict(matrix),
        model.predict(matrix),
        1e-12,
    )


def test_models_are_selected_by_id_recency_or_metric(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    model = LinearModel(["x"], [1.0], 0.0, IDENTITY_CALIBRATION)
    with pytest.raises(NoSuchModel):
        registry.choose()
    scores = [{"auc": 0.9, "f1": 0.1}, {"auc": 0.6, "f1": 0.5}, {"auc": NAN}]
    ids = [
        registry.save("linear", replace(model, intercept=i), evaluation=metrics)
        for i, metrics in enumerate(scores)
    ]
    assert [
        registry.find(selector).model_id
        for selector in ("auc", "f1", "latest", "unheard of")
    ] == [*ids, ids[0]]
    assert registry.find(ids[1]).model == replace(model, intercept=1)
    with pytest.raises(NoSuchModel):
        registry.choose("recall")


def test_missing_model_files_raise_load_error(spark, tmp_path):
    entry = spark.sql(
        "SELECT 7L AS model_id, 'kernel_svm' AS model_name, 'FourierMap' AS stored_as"
    )
    entry.write.parquet(str(tmp_path / "model_registry.parquet"))
    with pytest.raises(UnreadableModel, match="model 7"):
        Registry(spark, str(tmp_path)).load(7)


def test_missing_values_in_stored_weights_and_trees_default_to_zero(spark, tmp_path):
    weights = [("x", 2.0), ("x", NAN), (None, 1.0), None, ("absent", 5.0)]
    entries = [
        {
            "model_id": 1,
            "model_name": "logistic_regression",
            "saved_at": timestamp_at(),
            "intercept": INF,
            "weights": weights,
        },
        {"model_id": 2, "model_name": "boosted_trees", "intercept": -1.0},
    ]
    nodes = [
        (1, 1, "x", 1.0, 9.0),
        (1, 2, None, None, 0.5),
        (2, 1, "x", INF, None),
        (2, 2, None, None, 9.0),
        (2, 3, None, None, 2.0),
        (3, 1, None, None, NAN),
        (4, 2, None, None, 9.0),
    ]
    fields = ["tree_no", "node_no", "feature", "split_value", "leaf_value"]
    nodes = [dict(zip(fields, node), model_id=2) for node in nodes]
    registry = Registry(
        spark, write_tables(tmp_path, model_registry=entries, model_tree_nodes=nodes)
    )
    df = create_small_df(spark, [(0.0,), (1.0,)], "x double")
    for model_id, log_odds in {1: [0, 2], 2: [1.5, 1]}.items():
        actual = values(
            registry.load(model_id).model.predict(df), "failure_probability", "x"
        )
        assert actual == pytest.approx(1 / (1 + np.exp(-np.array(log_odds))))
    assert registry.choose().model_id == 1
