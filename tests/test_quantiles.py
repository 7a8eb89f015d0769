import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators import quantiles
from millwright.operators.frames import create_small_df
from tests.plant import INF, NAN

QUANTILE_LEVELS = [0, 0.25, 0.5, 0.6, 0.999, 1]


def make_edge_case_columns(num_rows=1501):
    rng = np.random.default_rng(0)
    return {
        "smooth": rng.normal(0, 3, num_rows),
        "tied": rng.choice([-0.0, 0.0, 1.0, 7.5], num_rows),
        "crowded": 1e9 + rng.integers(0, 999, num_rows) * 1e-6,
        "sprawling": rng.choice([-1, 1], num_rows)
        * 10.0 ** rng.uniform(-320, 300, num_rows),
        "constant": np.full(num_rows, -2.5),
    }


@pytest.mark.parametrize("zooming", [False, True])
def test_column_quantiles_are_exact(spark, monkeypatch, zooming):
    if zooming:
        monkeypatch.setattr(quantiles, "LISTABLE_ROWS", 3)
        monkeypatch.setattr(quantiles, "ZOOM_BINS", 8)
    columns = make_edge_case_columns()
    rows = [
        *zip(*columns.values()),
        *([invalid] * len(columns) for invalid in (None, NAN, INF, -INF)),
    ]
    df = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(3)
    for name, actual in quantiles.quantiles(df, list(columns), QUANTILE_LEVELS).items():
        assert actual == pytest.approx(
            np.quantile(columns[name], QUANTILE_LEVELS), rel=1e-12, abs=0
        ), name


def test_median_is_null_for_column_without_valid_values(spark):
    df = create_small_df(spark, [(NAN, 4), (None, None)], "empty double, lone int")
    assert quantiles.medians(df, ["empty", "lone"]) == {"empty": None, "lone": 4}


def test_grouped_quantiles_are_exact(spark, small_pieces):
    groups = dict(zip([None, "a", "b"], make_edge_case_columns(201).values())) | {
        "lone": np.array([4.0])
    }
    rows = [(key, x) for key, column in groups.items() for x in column] + [
        ("a", NAN),
        ("empty", None),
    ]
    df = create_small_df(spark, rows, "k string, x double")
    actual = dict(
        quantiles.grouped_quantiles(df, ["k"], "x", QUANTILE_LEVELS).collect()
    )
    assert actual == {
        key: pytest.approx(np.quantile(column, QUANTILE_LEVELS), rel=1e-12)
        for key, column in groups.items()
    }


@pytest.mark.parametrize("count", [0, 1, 30, 45, 89, 90, 200])
def test_bottom_k_breaks_ties(spark, count):
    df = spark.range(2**60, 2**60 + 90).withColumn(
        "score", (F.col("id") % 3).cast("double")
    )
    bottom_k_df = df.filter(
        quantiles.is_in_bottom_k(df, [F.col("score"), F.col("id")], lambda _: count)
    )
    assert sorted(bottom_k_df.collect()) == sorted(
        df.orderBy("score", "id").take(count)
    )
