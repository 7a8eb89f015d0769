"""Tests for classification, ranking and regression metrics, risk levels and degradation detection."""

import numpy as np
import pytest

from millwright.operators import metrics, performance, ranking
from millwright.operators.frames import create_small_df
from millwright.operators.risk import with_risk_levels
from tests.plant import INF, NAN
from tests.support import values


def make_predictions(spark, labels, scores):
    return create_small_df(
        spark, list(zip(labels, scores)), "y_true int, y_prob double"
    )


def test_average_precision_is_not_interpolated(spark):
    actual = ranking.ranking_metrics(
        make_predictions(spark, [0, 0, 1, 1, 1, None], [0.1, 0.4, 0.35, 0.8, NAN, 0.9])
    ).first()
    assert tuple(actual) == (2, 2, 0.75, pytest.approx(5 / 6))


def test_ranking_metrics_require_both_classes(spark):
    assert tuple(
        ranking.ranking_metrics(make_predictions(spark, [1, 1], [0.1, 0.4])).first()
    ) == (2, 0, None, None)


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark, small_pieces):
    curve = ranking.roc_curve(
        make_predictions(spark, [1, 1, 1, 0, 0, 0, 0, 1], range(8, 0, -1))
    ).orderBy("point_no")
    expected = [
        (0, 0, 0, 0),
        (1, 8, 0, 0.25),
        (2, 6, 0, 0.75),
        (3, 2, 1, 0.75),
        (4, 1, 1, 1),
    ]
    assert [tuple(row) for row in curve.collect()] == expected


def test_roc_curve_is_diagonal_for_constant_scores(spark):
    curve = ranking.roc_curve(make_predictions(spark, [0, 1, 0], [0.5] * 3)).orderBy(
        "point_no"
    )
    assert [tuple(row) for row in curve.collect()] == [(0, 0, 0, 0), (1, 0.5, 1, 1)]


def test_metrics_include_classes_seen_only_in_predictions(spark):
    cells = metrics.confusion_cells(
        create_small_df(spark, [(0, 0), (0, 2), (None, 5)], "y_true int, y_pred int")
    )
    assert sorted(map(tuple, metrics.confusion_matrix(cells).collect())) == [
        (0, 0, 1),
        (0, 2, 1),
        (2, 0, 0),
        (2, 2, 0),
    ]
    report = {
        row.class_name: (row.class_precision, row.support)
        for row in metrics.class_report(cells).collect()
    }
    assert report == {
        "0": (1, 2),
        "2": (0, 0),
        "macro avg": (0.5, 2),
        "weighted avg": (1, 2),
    }


def test_r_squared_for_single_constant_and_varying_targets(spark):
    rows = [
        (0, 1, 2),
        (1, 0.1, 0.1),
        (1, 0.1, 0.1),
        (2, 0.1, 0.1),
        (2, 0.1, 3),
        (3, 0, 4),
        (3, 2, 2),
        (3, INF, 0),
    ]
    actual = metrics.regression_metrics(
        create_small_df(spark, rows, "k int, y_true double, y_pred double"), ["k"]
    )
    assert values(actual, "r2", "k") == [None, 1, 0, -7]


@pytest.mark.parametrize("keys", [[], ["model_id"]])
@pytest.mark.parametrize(
    ("chances", "levels", "expected"),
    [
        ([0.1, 0.5, 0.9], 2, [1, 1, 2]),
        ([0.5, 0.5, NAN], 5, [3, 3, None]),
        ([-3, 0.1, 0.2, 0.3, 0.4, 7], 5, [1, 1, 2, 3, 4, 5]),
    ],
)
def test_risk_levels(spark, keys, chances, levels, expected):
    rows = [(i, None, probability) for i, probability in enumerate(chances)]
    df = create_small_df(spark, rows, "reading_id int, model_id int, p double")
    assert values(with_risk_levels(df, "p", levels, keys), "risk_level") == expected


def test_degradation_respects_metric_direction(spark):
    cases = [
        ("f1", 0.8, 0.7),
        ("mae", 0.0, 0.1),
        ("r2", -1.0, -0.5),
        ("rmse", 2.0, 2.1),
    ]
    df = create_small_df(
        spark, cases, "metric string, baseline double, value double"
    ).selectExpr("1 AS model_id", "*")

    def compare(threshold):
        return performance.compare_to_baselines(
            df.drop("baseline"), df.drop("value"), ["model_id"], threshold
        )

    assert values(compare(0.1), "relative_difference", "metric") == pytest.approx(
        [-0.125, INF, -0.5, -0.05]
    )
    assert values(compare(0.1), "degraded", "metric") == [True, True, False, False]
    assert values(compare(0.01), "degraded", "metric") == [True, True, False, True]
