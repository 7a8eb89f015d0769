"""Tests for forest shuffle payloads and shuffle file cleanup."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from millwright.models.blocks import Block
from millwright.models.trees import ensembles, forest
from millwright.models.trees.nodes import init_tree
from millwright.models.trees.parcels import PayloadEncoder, decode_payload
from millwright.models.trees.subtrees import FOREST_NODE_FIELDS, Growth
from millwright.workspace import SHUFFLE_CLEANUP, materialize, transient_shuffles
from tests.support import assert_same_table
from tests.test_trees import make_edge_case_rows, fit_forest, make_spark_examples


@pytest.mark.parametrize("rows", [[3], range(0, 600, 2), range(600)])
def test_payload_round_trip_is_bit_exact(rows):
    rng = np.random.default_rng(0)
    rows = np.array(rows)
    columns = np.stack(
        [
            rng.normal(size=600),
            rng.normal(size=600).round(3),
            np.full(600, 7.0),
            np.zeros(600),
        ]
    )
    columns[:3, :8] = [
        -0.0,
        np.nan,
        np.inf,
        -np.inf,
        5e-324,
        -1.7e308,
        2.0**53 + 2,
        1 / 3,
    ]
    integers = np.array([-(2**63), 2**63 - 1, 0])
    features, decoded_integers = decode_payload(
        PayloadEncoder(columns).parcel(rows, integers)
    )
    assert (
        features.tobytes() == columns[:, rows].tobytes()
        and decoded_integers.tolist() == integers.tolist()
    )


def test_eight_feature_row_serializes_to_under_twenty_bytes():
    rng = np.random.default_rng(0)
    top_tree = init_tree(1, FOREST_NODE_FIELDS)
    columns = rng.normal(60, 8, (8, 5000)).round(2)
    block = Block(
        ids=np.arange(5000),
        labels=rng.integers(2, size=5000, dtype=np.int8),
        columns=columns,
    )
    [batch] = forest._build_shard_payloads(
        Growth(42, 8, (1, 1), None, 2), [top_tree], range(1), block
    )
    assert batch.nbytes < 20 * 5000


def test_batched_training_matches_single_batch_and_cleans_up_shuffles(
    spark, monkeypatch
):
    examples = make_spark_examples(spark, make_edge_case_rows(900), partitions=1)
    cleanup_flags = []
    single_batch_model = fit_forest(examples, 400, trees=6)
    monkeypatch.setattr(forest, "WAVE_VALUES", 1)
    monkeypatch.setattr(
        forest,
        "materialize",
        lambda df: cleanup_flags.append(spark.conf.get(SHUFFLE_CLEANUP))
        or materialize(df),
    )
    assert_same_table(
        fit_forest(examples, 400, trees=6).nodes, single_batch_model.nodes, 0
    )
    assert cleanup_flags == ["true", "true"]


def test_overlapping_contexts_restore_shuffle_config_on_last_exit(spark):
    session = spark.newSession()
    first = transient_shuffles(session)
    second = transient_shuffles(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP) == "false"


def test_large_forest_materializes_one_total_per_row_per_batch(spark, monkeypatch):
    rows, materialized = make_edge_case_rows(300), []
    model = fit_forest(make_spark_examples(spark, rows, partitions=1), trees=6)
    input_df = spark.createDataFrame(pa.table(rows))
    large_model = replace(model, shipped_nodes=100)
    monkeypatch.setattr(ensembles, "WAVE_VALUES", 4 * 300 * 8)
    monkeypatch.setattr(
        ensembles,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert_same_table(large_model.predict(input_df), model.predict(input_df), 1e-15)
    assert [(df.columns, df.count()) for df in materialized[1:]] == [
        (["_row", "total"], 300)
    ] * 2
    assert large_model.predict(input_df.limit(0)).count() == 0
