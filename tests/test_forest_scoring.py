"""Tests for the shuffles used to score a forest that is too large to broadcast."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.models.blocks import map_blocks
from millwright.models.scorers import score_by_group
from millwright.models.trees import ensembles
from millwright.models.trees.parcels import decode_payload
from tests.support import assert_same_table
from tests.test_trees import make_edge_case_rows, fit_forest, make_spark_examples


@pytest.fixture(scope="module")
def fitted(spark):
    """Return training rows, a 24-tree forest fitted on them, and a copy that is one node over its broadcast limit."""
    rows = make_edge_case_rows(300)
    model = fit_forest(make_spark_examples(spark, rows, partitions=1), trees=24)
    return rows, model, replace(model, shipped_nodes=model.nodes.count() - 1)


@pytest.mark.parametrize("count", [1, 300])
def test_scoring_shuffles_each_row_once_per_tree_group(
    spark, monkeypatch, fitted, count
):
    (rows, broadcast_model, large_model), payload_dfs = fitted, []
    df = spark.createDataFrame(pa.table(rows[:count]))
    monkeypatch.setattr(
        ensembles,
        "map_blocks",
        lambda *args: payload_dfs.append(map_blocks(*args)) or payload_dfs[-1],
    )
    assert_same_table(large_model.predict(df), broadcast_model.predict(df), 1e-14)
    assert (
        sum(
            decode_payload(row.parcel)[0].shape[1]
            for payload_df in payload_dfs
            for row in payload_df.collect()
        )
        <= 8 * count
    )


def test_large_forests_are_scored_sequentially_across_folds(spark, monkeypatch, fitted):
    (rows, _, large_model), events, original_leaf_totals = (
        fitted,
        [],
        ensembles.ForestModel._leaf_totals,
    )

    def spy_leaf_totals(*args):
        events.append("start")
        totals = original_leaf_totals(*args)
        events.append("end")
        return totals

    monkeypatch.setattr(ensembles.ForestModel, "_leaf_totals", spy_leaf_totals)
    folds_df = make_spark_examples(spark, rows, partitions=1).rows.withColumn(
        "fold", F.pmod("id", F.lit(2))
    )
    assert score_by_group(
        folds_df, "fold", {0: [large_model], 1: [large_model]}
    ).count() == len(rows)
    assert events == ["start", "end"] * 2
