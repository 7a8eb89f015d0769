from datetime import timedelta

import numpy as np
import pytest

from millwright.operators.failures import (
    FailureHistory,
    FailureLabels,
    fails_within,
    failure_timeline,
    summarize_prior_predictions,
)
from millwright.operators.frames import create_small_df
from millwright.plans.augment import PAST_ONLY
from tests.support import timestamp_at, physical_plan, values


def make_readings(spark, hours):
    rows = [(i, 1, timestamp_at(hour)) for i, hour in enumerate(hours)]
    return create_small_df(
        spark,
        rows,
        "reading_id bigint, equipment_id bigint, reading_time timestamp_ntz",
    )


def make_failures(spark, hours):
    rows = [(i, 1, timestamp_at(hour), f"type {i}") for i, hour in enumerate(hours)]
    schema = "log_no bigint, equipment_id bigint, failure_timestamp timestamp_ntz, failure_type string"
    return create_small_df(spark, rows, schema)


def context(spark, reading_hours, failure_hours, *rules):
    return failure_timeline(
        make_readings(spark, reading_hours), make_failures(spark, failure_hours), *rules
    ).to_frame()


@pytest.mark.parametrize(
    ("choice", "hours", "targets"),
    [
        ("nearest", [None, 24, 14, 0, None], [0, 1, 1, 0, 0]),
        ("last_logged", [None, 24, 20, 6, None], [0, 1, 1, 1, 0]),
    ],
)
def test_label_horizon_includes_both_bounds(spark, choice, hours, targets):
    labelled_df = context(
        spark, [-1, 0, 10, 24, 31], [24, 30], FailureLabels(choice)
    ).withColumn("target", fails_within())
    assert values(labelled_df, "time_to_failure") == hours
    assert values(labelled_df, "target") == targets


@pytest.mark.parametrize(
    ("includes_now", "days", "counts"),
    [(True, [0, 30, 31], [1, 0, 0]), (False, [None, 30, 31], [0, 1, 0])],
)
def test_lookback_window_is_half_open(spark, includes_now, days, counts):
    result_df = context(spark, [0, 30 * 24, 31 * 24], [0], FailureHistory(includes_now))
    assert values(result_df, "days_since_last_failure") == days
    assert values(result_df, "failures_count_last_30days") == counts


@pytest.mark.parametrize("choice", ["nearest", "last_logged"])
def test_dense_failures_match_brute_force_search(spark, small_pieces, choice):
    rng = np.random.default_rng(5)
    reading_hours = rng.integers(0, 400, 150).tolist()
    failure_hours = rng.integers(0, 400, 120).tolist() + [77] * 60
    result_df = context(
        spark,
        reading_hours,
        failure_hours,
        FailureLabels(choice, timedelta(hours=7)),
        FailureHistory(lookback=timedelta(days=1)),
    )

    def find_next_failure(now):
        candidates = [
            (hour, log_no)
            for log_no, hour in enumerate(failure_hours)
            if now <= hour <= now + 7
        ]
        return (
            (min(candidates)[1] if choice == "nearest" else candidates[-1][1])
            if candidates
            else None
        )

    assert values(result_df, "next_failure_log_no") == [
        find_next_failure(now) for now in reading_hours
    ]
    expected_counts = [
        sum(now - 24 <= hour < now for hour in failure_hours) for now in reading_hours
    ]
    assert values(result_df, "failures_count_last_1days") == expected_counts


def test_machine_without_failures_has_empty_history(spark):
    [row] = context(spark, [0], [], FailureLabels(), FailureHistory()).collect()
    assert (
        row.failure_soon,
        row.days_since_last_failure,
        row.failures_count_last_30days,
    ) == (0, None, 0)


def test_counts_warnings_in_24_hours_strictly_before_failure(spark, small_pieces):
    rows = [
        (1, timestamp_at(hour), y_pred)
        for hour, y_pred in [
            (-1, 1),
            (0, 0),
            (5, 2),
            (5, None),
            (9, 1),
            (24, 1),
            (60, 1),
        ]
    ]
    predictions_df = create_small_df(
        spark, rows, "equipment_id bigint, predicted_at timestamp_ntz, y_pred int"
    )
    result_df = summarize_prior_predictions(
        make_failures(spark, [24, 24, 60]), predictions_df
    )
    assert values(result_df, "prediction_count", "log_no") == [4, 4, 0]
    assert values(result_df, "warning_count", "log_no") == [2, 2, 0]
    assert values(result_df, "lead_hours", "log_no") == [19, 19, None]


def test_augmentation_uses_one_shuffle_and_no_joins(spark):
    readings_df = spark.range(20_000).selectExpr(
        "id AS reading_id",
        "id % 50 AS equipment_id",
        "timestamp_seconds(id)::timestamp_ntz AS reading_time",
        "1D AS pressure",
    )
    plan = physical_plan(PAST_ONLY.apply(readings_df, make_failures(spark, [1])))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "BatchEvalPython" not in plan


def test_augmentation_requires_equipment_id_column(spark):
    with pytest.raises(ValueError, match="equipment_id"):
        PAST_ONLY.apply(
            make_readings(spark, [0]).drop("equipment_id"), make_failures(spark, [])
        )
