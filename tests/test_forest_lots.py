"""Tests for forest sharding: overlapping nodes from different trees share the rows shuffled to their task."""

import numpy as np
import pandas as pd

from millwright.models.blocks import map_blocks
from millwright.models.trees import forest
from millwright.models.trees.lots import assign_shards
from millwright.models.trees.parcels import decode_payload
from tests.support import settings
from tests.test_trees import fit_forest, make_spark_examples


def test_row_replication_is_well_below_tree_count(spark, monkeypatch):
    rng = np.random.default_rng(0)
    payload_dfs = []
    num_trees = 8 * max(8, spark.sparkContext.defaultParallelism)
    pdf = pd.DataFrame(rng.normal(size=(2000, 4)), columns=list("abcd"))
    pdf = pdf.assign(
        id=pdf.index,
        label=(pdf.sum(axis=1) + rng.normal(size=2000) > 0).astype("int32"),
    )
    monkeypatch.setattr(
        forest,
        "map_blocks",
        lambda *args: payload_dfs.append(map_blocks(*args)) or payload_dfs[-1],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        model = fit_forest(
            make_spark_examples(spark, pdf, list("abcd"), partitions=1),
            600,
            trees=num_trees,
            max_depth=5,
        )
    num_shuffled_rows = sum(
        decode_payload(row.parcel)[0].shape[1]
        for payload_df in payload_dfs
        for row in payload_df.collect()
    )
    assert num_shuffled_rows < num_trees * len(pdf) / 3
    assert model.nodes.where("feature IS NULL").agg({"train_rows": "sum"}).first()[
        0
    ] == num_trees * len(pdf)


def test_nodes_with_same_rows_share_a_shard():
    low_ids = list(range(10))
    high_ids = list(range(10, 20))
    assert assign_shards(
        np.full(5, 100), [low_ids, high_ids, low_ids, high_ids, high_ids], 10, 1000, 150
    ).tolist() == [1, 0, 1, 0, 0]


def test_shard_size_is_bounded_by_workload_and_unsampled_rows():
    assert np.bincount(
        assign_shards(np.full(6, 100), [list(range(10))] * 6, 10, 300, 150)
    ).tolist() == [3, 3]
    assert np.bincount(
        assign_shards(np.full(6, 100), [[]] * 6, 10, 1000, 250)
    ).tolist() == [2, 2, 2]
