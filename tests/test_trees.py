"""Test random forests and boosted trees against exhaustive split search, and fits that share data passes."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millwright.models.blocks import (
    FAN_IN,
    Block,
    CachedBlocks,
    Aggregation,
    ResidentBlocks,
    Subset,
    uniform,
)
from millwright.models.examples import Examples
from millwright.models.families import MODEL_FAMILIES
from millwright.models.linear import LinearSvm, Logistic, fit_linear
from millwright.models.trees import ensembles, forest, splits
from millwright.models.trees.boosting import (
    DepthwiseBoosting,
    ExactBoosting,
    LeafwiseBoosting,
    fit_boosting,
)
from millwright.models.trees.cells import MAX_BINS, find_bin_thresholds
from millwright.models.trees.nodes import midpoint
from millwright.models.trees.subtrees import Growth
from millwright.workspace import checkpoint
from tests.support import assert_same_table
from tests.tree_rules import (
    assert_best_first_growth,
    assert_exact_boosting,
    assert_valid_forest_splits,
)

FEATURES = ["smooth", "coarse", "spiky", "flag", "constant"]


class InMemoryBlocks(ResidentBlocks):
    """Three in-memory blocks aggregated without Spark, so tests can run thousands of passes cheaply."""

    @classmethod
    def of(cls, pdf):
        def make_block(partition_pdf):
            key_arrays = {
                f"{name}s": partition_pdf[name].to_numpy()
                for name in ("id", "label", "group")
            }
            return Block(
                **key_arrays,
                columns=np.ascontiguousarray(partition_pdf[FEATURES].to_numpy().T)
                + 0.0,
            )

        return cls(make_block(pdf[i::3]) for i in range(3))

    def derive(self, transform):
        self.derived = super().derive(transform)
        return self.derived

    def ask(self, *aggregations):
        results = super().ask(*aggregations)
        assert all(
            result.size <= aggregation.size
            for result, aggregation in zip(results, aggregations)
        )
        return results


def make_edge_case_rows(count, seed=0):
    """Generate rows with ties, a frequent value, signed zeros, outliers, a constant feature and conflicting labels."""
    rng = np.random.default_rng(seed)
    spiky = np.where(rng.random(count) < 0.3, 0, rng.standard_cauchy(count) ** 3)
    columns = [
        rng.normal(size=count),
        rng.normal(size=count).round(),
        spiky,
        rng.integers(2, size=count),
        7,
    ]
    pdf = pd.DataFrame(dict(zip(FEATURES, columns)), dtype=float)
    pdf[: count // 10] = pdf.iloc[0]
    risk = pdf["smooth"] + pdf["coarse"] * pdf["flag"] + 1.5 * rng.normal(size=count)
    return pdf.assign(
        id=np.arange(count) - 5,
        label=(risk > 1.5).astype("int32"),
        group=np.arange(count) % 4,
    )


def make_examples_metadata(pdf, groups=None, features=FEATURES):
    subset_pdf = pdf if groups is None else pdf[pdf["group"].isin(groups)]
    return Examples(
        None, features, subset_pdf["label"].value_counts().to_dict(), groups
    )


def compute_thresholds(pdf):
    return find_bin_thresholds(
        InMemoryBlocks.of(pdf), [Subset.of(make_examples_metadata(pdf))]
    )[None]


def make_spark_examples(spark, pdf, features=FEATURES, partitions=3):
    examples = Examples.of(spark.createDataFrame(pa.table(pdf)), "id", features)
    return replace(
        examples, rows=checkpoint(examples.rows.repartition(partitions, "id"))
    )


def get_tree_nodes(model):
    nodes = model.nodes.to_pandas()
    return nodes.assign(
        leaf_value=nodes["value"].where(nodes["feature"].isna()),
        intercept=model.intercept,
    )


def fit_boosted_nodes(pdf, method, seed=42):
    return get_tree_nodes(
        *fit_boosting(
            InMemoryBlocks.of(pdf), [(make_examples_metadata(pdf), method)], seed
        )
    )


@pytest.mark.parametrize("count", [30, 300, 50_000])
def test_bin_size_is_bounded_excluding_most_frequent_value(count):
    pdf = make_edge_case_rows(count)
    for feature, thresholds in zip(FEATURES, compute_thresholds(pdf)):
        bins = pdf.groupby(thresholds.searchsorted(pdf[feature], "right"))[feature]
        assert len(bins) == len(thresholds) + 1 <= MAX_BINS
        assert all(
            len(bin_values) - bin_values.value_counts().max() <= count / 200
            for _, bin_values in bins
        )


def test_midpoint_separates_adjacent_and_very_large_doubles():
    lower = np.array([1.0, 0.0, 1.5e308])
    upper = np.array([np.nextafter(1, 2), 5e-324, 1.7e308])
    assert (lower < midpoint(lower, upper)).all() and (
        midpoint(lower, upper) <= upper
    ).all()


@pytest.mark.parametrize(
    ("count", "trees", "depth"), [(40, 200, 3), (3000, 30, 5), (60_000, 6, 3)]
)
def test_exact_boosting_matches_exhaustive_split_search(count, trees, depth):
    pdf = make_edge_case_rows(count)
    assert_exact_boosting(
        fit_boosted_nodes(pdf, ExactBoosting(trees, 0.3, depth)),
        pdf,
        FEATURES,
        0.3,
        depth,
    )


def test_low_refined_cell_limit_does_not_change_splits(monkeypatch):
    pdf = make_edge_case_rows(30_000)
    expected_nodes = fit_boosted_nodes(pdf, ExactBoosting(3))
    monkeypatch.setattr(splits, "REFINED_CELLS", 64)
    pd.testing.assert_frame_equal(
        fit_boosted_nodes(pdf, ExactBoosting(3)), expected_nodes
    )


def test_nodes_with_constant_residuals_skip_bin_refinement():
    pdf = make_edge_case_rows(20_000).eval("label = 1 * (flag > 0)")
    blocks = InMemoryBlocks.of(pdf)
    [model] = fit_boosting(blocks, [(make_examples_metadata(pdf), ExactBoosting(5))], 0)
    assert (len(model.nodes), blocks.derived.passes) == (5 * 3, 5 * 2)


@pytest.mark.parametrize(
    ("count", "trees", "leaves"),
    [(45, 5, 31), (400, 100, 31), (5000, 8, 31), (5000, 4, 63)],
)
def test_leafwise_boosting_splits_highest_gain_leaf_first(count, trees, leaves):
    pdf = make_edge_case_rows(count)
    nodes = fit_boosted_nodes(pdf, LeafwiseBoosting(trees, max_leaves=leaves))
    thresholds = dict(zip(FEATURES, compute_thresholds(pdf)))
    assert_best_first_growth(nodes, pdf, thresholds, leaves)
    assert count < 5000 or (
        len(nodes) == trees * (2 * leaves - 1) and nodes["depth"].max() > 6
    )


def test_leafwise_boosting_needs_far_fewer_passes_than_splits():
    pdf = make_edge_case_rows(5000)
    blocks = InMemoryBlocks.of(pdf)
    fit_boosting(
        blocks, [(make_examples_metadata(pdf), LeafwiseBoosting(10, max_leaves=63))], 0
    )
    assert blocks.derived.passes < 10 * 62 / 3


def test_rows_and_features_are_sampled_once_per_tree():
    pdf = make_edge_case_rows(4000)
    nodes = fit_boosted_nodes(
        pdf, DepthwiseBoosting(20, row_sampling=0.5, feature_sampling=0.4), seed=7
    )
    features_by_tree = (
        nodes.dropna(subset="feature").groupby("tree_no")["feature"].agg(frozenset)
    )
    assert (
        features_by_tree.map(len).max() == 2
        and features_by_tree.nunique() > 3
        and nodes["depth"].max() == 3
    )
    sample_sizes = [
        np.count_nonzero(uniform(7, tree_no, pdf["id"].to_numpy()) < 0.5)
        for tree_no in range(1, 21)
    ]
    assert nodes.query("depth == 0")["train_rows"].tolist() == sample_sizes and np.mean(
        sample_sizes
    ) == pytest.approx(2000, 0.02)


def test_shared_pass_fits_match_independent_fits():
    pdf = make_edge_case_rows(2000)
    methods = [ExactBoosting(4), LeafwiseBoosting(3), DepthwiseBoosting(5, max_depth=5)]
    fits = [
        (make_examples_metadata(pdf, groups), method)
        for groups in [(0, 1), (1, 2, 3)]
        for method in methods
    ]
    for (subset, method), model in zip(
        fits, fit_boosting(InMemoryBlocks.of(pdf), fits, 42)
    ):
        pd.testing.assert_frame_equal(
            get_tree_nodes(model),
            fit_boosted_nodes(pdf[pdf["group"].isin(subset.groups)], method),
        )


def test_logistic_grid_pass_count_matches_slowest_fit():
    pdf = make_edge_case_rows(2000)
    independent_blocks = []
    fits = [
        (make_examples_metadata(pdf, groups), Logistic(cost))
        for groups in [(0, 1), (2, 3), None]
        for cost in (0.1, 1, 10)
    ]
    shared_blocks = InMemoryBlocks.of(pdf)
    for fit, model in zip(fits, fit_linear(shared_blocks, fits, 0)):
        independent_blocks.append(InMemoryBlocks.of(pdf))
        assert [model] == fit_linear(independent_blocks[-1], [fit], 0)
    assert shared_blocks.passes == max(blocks.passes for blocks in independent_blocks)


def test_linear_svm_minimizes_hinge_objective():
    pdf = make_edge_case_rows(2000)
    rng = np.random.default_rng(0)
    [model] = fit_linear(
        InMemoryBlocks.of(pdf), [(make_examples_metadata(pdf), LinearSvm(C=2))], 0
    )
    design_matrix = np.c_[pdf[FEATURES], np.ones(2000)]
    labels = pdf["label"].to_numpy()

    def objective(coefficients):
        losses = np.maximum(0, 1 - (2 * labels - 1) * (design_matrix @ coefficients))
        return coefficients[:-1] @ coefficients[:-1] / 2 + 2 * losses @ (
            1000 / np.bincount(labels)[labels]
        )

    fitted_coefficients = np.array([*model.weights, model.intercept])
    perturbations = rng.normal(size=(3000, 6)) * 10 ** rng.uniform(-9, 0, (3000, 6))
    assert min(
        objective(fitted_coefficients + delta) for delta in perturbations
    ) > objective(fitted_coefficients) * (1 - 2e-5)


def test_boosting_recovers_from_cache_eviction(spark):
    pdf = make_edge_case_rows(600)
    checkpoint_paths = set()

    class EvictingBlocks(CachedBlocks):
        checkpoint_interval = 1

        def ask(self, *aggregations):
            results = super().ask(*aggregations)
            checkpoint_paths.update(
                rdd.getCheckpointFile() for rdd in self._checkpointed
            )
            self._blocks.unpersist(blocking=True)
            return results

    with EvictingBlocks.of(make_spark_examples(spark, pdf)) as blocks:
        [model] = fit_boosting(
            blocks, [(make_examples_metadata(pdf), ExactBoosting(3, max_depth=2))], 42
        )
    pd.testing.assert_frame_equal(
        get_tree_nodes(model), fit_boosted_nodes(pdf, ExactBoosting(3, max_depth=2))
    )
    assert len(checkpoint_paths) == 2 and not any(
        Path(path.removeprefix("file:")).exists() for path in checkpoint_paths
    )


def test_tree_aggregation_merges_more_partitions_than_fan_in(spark):
    with CachedBlocks.of(
        make_spark_examples(spark, make_edge_case_rows(30), partitions=FAN_IN + 4)
    ) as blocks:
        row_count_agg = Aggregation(lambda block: len(block.ids), 1)
        max_id_agg = Aggregation(lambda block: block.ids.max(), 1, max)
        assert blocks.ask(row_count_agg, max_id_agg) == [30, 24]


def fit_forest(examples, subtree_rows=None, **settings):
    with CachedBlocks.of(examples) as blocks:
        return forest.fit_forests(
            blocks, [(examples, forest.Forest(**settings))], 42, subtree_rows
        )[0]


@pytest.fixture(scope="module")
def forests(spark):
    """Fit the same forest twice: mostly within tasks, and with distributed splits down to nodes of 200 rows."""
    pdf = make_edge_case_rows(900)
    settings = {"trees": 4, "max_depth": None, "min_samples_split": 5}
    return (
        pdf,
        fit_forest(make_spark_examples(spark, pdf, partitions=1), **settings),
        fit_forest(make_spark_examples(spark, pdf), 200, **settings),
    )


def test_forest_nodes_satisfy_split_criteria(forests):
    pdf, _, model = forests
    nodes = model.nodes.toPandas().rename(columns={"value": "failure_share"})
    strategy = Growth(42, 5, (1, 1), None, 5)
    assert_valid_forest_splits(
        nodes,
        pdf,
        FEATURES,
        lambda tree_no: strategy.draws(tree_no, pdf["id"].to_numpy()),
        5,
    )
    min_size_parents = nodes.query("drawn_rows == 5")[["tree_no", "node_no"]].rename(
        columns={"node_no": "parent_no"}
    )
    assert {1, 4} <= set(nodes.merge(min_size_parents)["drawn_rows"])


def test_bootstrap_counts_are_uncorrelated_with_unit_mean_and_variance():
    first_counts, second_counts = (
        Growth(42, 5, (1, 1), None, 5).draws(tree_no, np.arange(10**6))
        for tree_no in (1, 2)
    )
    assert (
        first_counts.mean(),
        first_counts.var(),
        np.corrcoef(first_counts, second_counts)[0, 1],
    ) == pytest.approx((1, 1, 0), abs=0.005)


def test_distributed_splits_match_task_local_splits(forests):
    _, local_model, distributed_model = forests
    assert (
        distributed_model.nodes.where("in_crown").count()
        > 2 * local_model.nodes.where("in_crown").count()
    )
    assert_same_table(
        *(
            model.nodes.drop("node_no", "parent_no", "part", "in_crown")
            for model in (local_model, distributed_model)
        )
    )


def test_forest_too_large_to_broadcast_gives_same_predictions(spark, forests):
    pdf, _, model = forests
    df = spark.createDataFrame(pa.table(pdf[:300]))
    join_based_model = ensembles.ForestModel(
        FEATURES, model.nodes, shipped_nodes=40, visiting_values=400
    )
    assert_same_table(join_based_model.predict(df), model.predict(df), 1e-12)


def test_tree_depth_can_exceed_thirty(spark):
    pdf = pd.DataFrame({"id": range(2400), "x": np.arange(2400.0) // 12}).eval(
        "label = id // 12 % 2"
    )
    model = fit_forest(make_spark_examples(spark, pdf, ["x"]), trees=4, max_depth=None)
    assert model.nodes.agg({"depth": "max"}).first()[0] > 30


@pytest.mark.parametrize(
    ("family", "trees"), [("gradient_boosting", 2), ("random_forest", 21)]
)
def test_detects_all_failures_in_top_sensor_percentile(spark, family, trees):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(20_000, 4)), columns=list("abcd")
    )
    pdf = pdf.assign(id=pdf.index, label=(pdf["c"].rank() > 19_800).astype("int32"))
    model = MODEL_FAMILIES[family].fit(
        make_spark_examples(spark, pdf, list("abcd")), {"trees": trees}
    )
    assert (
        model.predict(spark.createDataFrame(pa.table(pdf)))
        .where("predicted_failure != label")
        .count()
        == 0
    )
    assert max(model.importances(), key=model.importances().get) == "c"
