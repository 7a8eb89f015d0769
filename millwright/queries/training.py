"""Queries that fit models on earlier labelled samples and score a later holdout set.

Training requires both classes, so these queries return no rows if only one is present.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.examples import Examples, TooFewExamplesError
from millwright.models.families import MODEL_FAMILIES, Settings
from millwright.models.registry import Registry
from millwright.models.scorers import MARGIN, Model
from millwright.models.trees.ensembles import FOREST_TABLE_SCHEMA, BoostedModel
from millwright.models.trees.nodes import NODE_TABLE_SCHEMA
from millwright.models.tuning import CrossValidation
from millwright.operators.frames import create_small_df, union_by_name
from millwright.operators.oversampling import Oversampling
from millwright.operators.splitting import TEST, TRAIN, select_split
from millwright.plans.backtest import backtest
from millwright.plans.evaluate import importance_table
from millwright.plans.train import (
    TrainingPlan,
    TrainingResult,
    holdout_metrics,
    train_model,
    train_models,
)
from millwright.queries.inputs import SAMPLE_ID, load_feature_matrix
from millwright.schemas import LABEL, PREDICTION, PROBABILITY
from millwright.session import run_concurrently
from millwright.sources.files import read_table
from millwright.workspace import materialize, new_folder_path

_SCORED_COLUMNS = (SAMPLE_ID, LABEL, PROBABILITY, PREDICTION)
_LINEAR_AND_FOREST = ("logistic_regression", "random_forest")


def _load_train_test_split(
    spark: SparkSession, folder: str
) -> tuple[Examples, DataFrame]:
    """Return the training examples and the test DataFrame."""
    matrix, features = load_feature_matrix(spark, folder)
    return Examples.of(select_split(matrix, TRAIN), SAMPLE_ID, features), select_split(
        matrix, TEST
    )


def _fit_default_models(
    examples: Examples, families: Sequence[str]
) -> Mapping[str, Model]:
    """Fit one model per family with default hyperparameters."""
    if not all(examples.counts.values()):
        return {}
    with examples.temporarily_stored() as stored_examples:
        fit_actions = [
            partial(MODEL_FAMILIES[name].fit, stored_examples) for name in families
        ]
        return dict(
            zip(
                families,
                run_concurrently(stored_examples.rows.sparkSession, fit_actions),
            )
        )


def _score_holdout(examples: Examples, test: DataFrame, family: str) -> DataFrame:
    if model := _fit_default_models(examples, [family]).get(family):
        return model.predict(test)
    return test.limit(0).withColumns(
        {PROBABILITY: F.lit(0.0), PREDICTION: F.lit(0), MARGIN: F.lit(0.0)}
    )


def fit_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced, regularised logistic regression and score the holdout set."""
    return _score_holdout(
        *_load_train_test_split(spark, folder), "logistic_regression"
    ).select(*_SCORED_COLUMNS)


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced random forest and score the holdout set."""
    return _score_holdout(
        *_load_train_test_split(spark, folder), "random_forest"
    ).select(*_SCORED_COLUMNS)


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Fit unweighted gradient-boosted trees and score the holdout set."""
    return _score_holdout(
        *_load_train_test_split(spark, folder), "gradient_boosting"
    ).select(*_SCORED_COLUMNS)


def fit_weighted_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Fit boosted trees with row and feature subsampling and upweighted failures, and score the holdout set."""
    examples, test = _load_train_test_split(spark, folder)
    scored = _score_holdout(examples, test, "weighted_boosting")
    return scored.select(
        *_SCORED_COLUMNS, F.lit(examples.positive_weights()[1]).alias("positive_weight")
    )


def fit_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced linear SVM and return holdout margins and calibrated probabilities."""
    return _score_holdout(*_load_train_test_split(spark, folder), "linear_svm").select(
        *_SCORED_COLUMNS, MARGIN
    )


def fit_kernel_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced RBF-kernel SVM and return holdout margins and calibrated probabilities."""
    return _score_holdout(*_load_train_test_split(spark, folder), "kernel_svm").select(
        *_SCORED_COLUMNS, MARGIN
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by importance for a fitted random forest and a fitted logistic regression."""
    examples, _ = _load_train_test_split(spark, folder)
    return importance_table(spark, _fit_default_models(examples, _LINEAR_AND_FOREST))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-fold average precision for each logistic regression regularisation strength."""
    schema = """c double, fold_no int, held_out_rows bigint, held_out_positives bigint, avg_precision double,
        cv_score double, is_best boolean"""
    try:
        cv = CrossValidation.of(_load_train_test_split(spark, folder)[0], folds=5)
    except TooFewExamplesError:
        return create_small_df(spark, [], schema)
    tuning_result = cv.tune(MODEL_FAMILIES["logistic_regression"])
    rows = [
        (
            trial.settings["C"],
            fold_no,
            held_out.size,
            held_out.counts[1],
            score,
            trial.cv_score,
            trial is tuning_result.best,
        )
        for trial in tuning_result.trials
        for fold_no, ((_, held_out), score) in enumerate(
            zip(cv.folds, trial.fold_scores), start=1
        )
    ]
    return create_small_df(spark, rows, schema)


def _score_with_models(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """Add each model's probability and prediction as a struct named after the model, and materialize once."""
    for name, model in models.items():
        rows = model.predict(rows).select(
            *rows.columns, F.struct(PROBABILITY, PREDICTION).alias(name)
        )
    return materialize(rows) if models else rows


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Score the holdout set before saving each model, then again after reloading with the feature order reversed."""
    examples, test = _load_train_test_split(spark, folder)
    models_folder = new_folder_path(spark, "models")
    schema = """model_name string, sample_id bigint, label int, feature_names string, probability_before double,
        probability_after double"""
    comparisons = [create_small_df(spark, [], schema)]
    models = _fit_default_models(examples, _LINEAR_AND_FOREST)
    scored = _score_with_models(models, test)
    for name, model in models.items():
        original_predictions = scored.select(
            *test.columns, f"{name}.*", F.lit(name).alias("model_name")
        )
        metrics = holdout_metrics(original_predictions).first().asDict()
        model_id = Registry(spark, models_folder).save(
            name, model, MODEL_FAMILIES[name].defaults, evaluation=metrics
        )

        reloaded_model = Registry(spark, models_folder).load(model_id).model
        passthrough_columns = [
            "model_name",
            SAMPLE_ID,
            LABEL,
            F.col(PROBABILITY).alias("probability_before"),
        ]
        reloaded_predictions = reloaded_model.predict(
            original_predictions.select(
                *passthrough_columns, *reversed(examples.features)
            )
        )
        feature_names = F.lit(",".join(reloaded_model.features))
        comparison = reloaded_predictions.withColumns(
            {"feature_names": feature_names, "probability_after": F.col(PROBABILITY)}
        )
        comparisons.append(comparison.select(comparisons[0].columns))
    return union_by_name(comparisons)


def join_model_summary(result: TrainingResult) -> DataFrame:
    """Join predictions to the training summary, which is broadcast because it has one row per model family."""
    chosen_c = F.get_json_object("settings", "$.C").cast("double")
    return result.predictions.join(
        F.broadcast(result.summary.withColumn("chosen_c", chosen_c)), "model_name"
    )


def _run_training_plan(
    spark: SparkSession, folder: str, plan: TrainingPlan
) -> DataFrame:
    return join_model_summary(
        train_models(
            *_load_train_test_split(spark, folder),
            Registry(spark, new_folder_path(spark, "models")),
            plan,
        )
    )


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save three model families; return holdout predictions, settings, metrics and a best-model flag."""
    families = ("logistic_regression", "linear_svm", "random_forest")
    plan = TrainingPlan(
        families=families, grids={"random_forest": {"max_depth": (10, 20)}}, folds=3
    )
    summary_columns = ["settings", "cv_score", "auc", "pr_auc", "is_best"]
    return _run_training_plan(spark, folder, plan).select(
        "model_name", *_SCORED_COLUMNS, *summary_columns
    )


def train_with_oversampling(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and fit a logistic regression with synthetic oversampling of failures, and score the holdout set."""
    plan = TrainingPlan(
        families=["logistic_regression"], folds=3, oversampling=Oversampling()
    )
    count_before, count_after = (
        F.expr(f"negatives_{stage} + positives_{stage}")
        for stage in ("before", "after")
    )
    count_columns = [
        count_before.alias("train_rows"),
        (count_after - count_before).alias("synthetic_rows"),
    ]
    score_columns = [PROBABILITY, PREDICTION, "chosen_c", "cv_score", "auc", "pr_auc"]
    return _run_training_plan(spark, folder, plan).select(
        SAMPLE_ID, LABEL, *count_columns, *score_columns
    )


def _train_and_save_model(
    spark: SparkSession,
    folder: str,
    family: str,
    settings: Settings,
    publish: bool = False,
) -> Model | None:
    registry = Registry(spark, new_folder_path(spark, "models"))
    try:
        return train_model(
            *_load_train_test_split(spark, folder),
            registry,
            family,
            settings,
            publish=publish,
        )[1]
    except TooFewExamplesError:
        return None


def _get_boosted_tree_nodes(
    spark: SparkSession, model: BoostedModel | None
) -> DataFrame:
    nodes = (
        model.node_table(spark)
        if model
        else create_small_df(spark, [], NODE_TABLE_SCHEMA)
    )
    leaf_value = F.when(F.isnull("feature"), F.col("value")).alias("leaf_value")
    intercept = F.lit(model.intercept if model else 0.0).alias("intercept")
    id_columns = "tree_no", "node_no", "parent_no"
    return nodes.select(
        *id_columns, "feature", "split_value", leaf_value, "train_rows", intercept
    )


def grow_full_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save an unlimited-depth forest and return its nodes. A split requires five distinct rows."""
    model = _train_and_save_model(
        spark, folder, "random_forest", {"max_depth": None, "min_samples_split": 5}
    )
    nodes = model.nodes if model else create_small_df(spark, [], FOREST_TABLE_SCHEMA)
    return nodes.withColumn("failure_share", F.col("value")).drop(
        "gain", "value", "part", "in_crown"
    )


def publish_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Train exact-split boosted trees and return the nodes as published for serving, with training row counts."""
    model = _train_and_save_model(spark, folder, "gradient_boosting", {}, publish=True)
    return _get_boosted_tree_nodes(spark, model and model.numbered_by_path()).drop(
        "parent_no"
    )


def train_leafwise_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save class-weighted 31-leaf boosted trees; return their nodes numbered in split order."""
    return _get_boosted_tree_nodes(
        spark, _train_and_save_model(spark, folder, "leaf_limited_boosting", {})
    )


def backtest_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions and PR AUC for a logistic regression retrained weekly and for the frozen first-week model."""
    result = backtest(
        read_table(spark, folder, "training_samples"),
        new_folder_path(spark, "backtest"),
    )
    weekly_predictions = result.predictions.join(
        F.broadcast(result.report), "period_start"
    )
    week_start = F.col("period_start").cast("date").alias("week_start")
    score_columns = [PROBABILITY, "frozen_probability", "pr_auc", "frozen_pr_auc"]
    return weekly_predictions.select(
        SAMPLE_ID, week_start, "train_rows", LABEL, *score_columns
    )
