"""Tests for the cost of training passes and the amount of data they collect to the driver."""

import pickle
from threading import get_ident

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from millwright.models import linear
from millwright.models.blocks import CachedBlocks
from millwright.models.trees import splits
from millwright.models.trees.boosting import (
    ExactBoosting,
    LeafwiseBoosting,
    fit_boosting,
)
from tests.test_trees import (
    FEATURES,
    InMemoryBlocks,
    make_edge_case_rows,
    fit_boosted_nodes,
    get_tree_nodes,
    make_spark_examples,
    make_examples_metadata,
)


def measure_collected_bytes(spark, df, method):
    """Return the bytes a six-partition fit collects to the driver, asserting its trees match an in-memory fit."""
    sizes = []
    original_collect = RDD.collect
    thread_id = get_ident()

    def collect_spy(rdd):
        collected = original_collect(rdd)
        sizes.append(len(pickle.dumps(collected)) * (get_ident() == thread_id))
        return collected

    with pytest.MonkeyPatch.context() as patch, CachedBlocks.of(
        make_spark_examples(spark, df, partitions=6)
    ) as blocks:
        patch.setattr(RDD, "collect", collect_spy)
        [model] = fit_boosting(blocks, [(make_examples_metadata(df), method)], 42)
    pd.testing.assert_frame_equal(get_tree_nodes(model), fit_boosted_nodes(df, method))
    return sum(sizes)


def test_exact_split_search_keeps_cells_on_executors(spark):
    assert (
        measure_collected_bytes(spark, make_edge_case_rows(20_000), ExactBoosting(2))
        < 600_000
    )


def test_exact_split_search_keeps_histogram_bins_on_executors(monkeypatch):
    original_ask, sizes = InMemoryBlocks.ask, []

    def ask_spy(blocks, *requests):
        results = original_ask(blocks, *requests)
        pairs = zip(requests, results)
        sizes.extend(
            (8 * request.size, result.nbytes)
            for request, result in pairs
            if request.merge is splits._merge_histograms
        )
        return results

    monkeypatch.setattr(InMemoryBlocks, "ask", ask_spy)
    fit_boosted_nodes(make_edge_case_rows(20_000), ExactBoosting(2))
    aggregated_bytes, returned_bytes = np.sum(sizes, axis=0)
    assert returned_bytes < aggregated_bytes / 4


def test_each_histogram_is_collected_to_driver_once(spark):
    assert (
        measure_collected_bytes(spark, make_edge_case_rows(3000), LeafwiseBoosting(1))
        < 600_000
    )


def test_large_kernel_fit_uses_single_precision_fourier_features(monkeypatch):
    df = make_edge_case_rows(20_000).eval("smooth = smooth + 1e6")

    def fit_and_compute_margins():
        [model] = linear.fit_linear(
            InMemoryBlocks.of(df),
            [(make_examples_metadata(df), linear.KernelSvm(kernel_error=0.1))],
            0,
        )
        fourier_features = np.cos(
            df[FEATURES].to_numpy() @ model.mapping.frequencies.T + model.mapping.phases
        )
        return (
            np.sqrt(2 / fourier_features.shape[1])
            * fourier_features
            @ model.linear.weights
            + model.linear.intercept
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            linear,
            "_waves",
            lambda *_: pytest.fail("Waves were computed in double precision"),
        )
        single_precision_margins = fit_and_compute_margins()
    monkeypatch.setattr(linear, "_SINGLE_ROWS", len(df) + 1)
    np.testing.assert_allclose(
        single_precision_margins, fit_and_compute_margins(), atol=1e-4
    )
