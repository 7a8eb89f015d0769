"""Fleet analyses for maintenance planning: pre-failure sensor behavior and machine prioritization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import coalesce_zero
from millwright.operators.cleaning import keyed
from millwright.operators.failures import (
    FailureHistory,
    FailureLabels,
    failure_timeline,
)
from millwright.operators.frames import existing_columns
from millwright.operators.series import with_ranking
from millwright.schemas import MACHINE_ID, PROBABILITY, SENSORS

RECENT_ROWS = 5


def compare_pre_failure_readings(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Average each machine's cleaned readings, separately for pre-failure windows and all other times."""
    series = failure_timeline(
        readings, failures, FailureLabels(), FailureHistory(), history=RECENT_ROWS
    )
    recent_vibration = F.avg("vibration").over(
        series.window.rowsBetween(-RECENT_ROWS, -1)
    )
    return (
        series.with_columns({"recent_vibration": recent_vibration})
        .to_frame()
        .groupBy(MACHINE_ID, "failure_soon")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in [*existing_columns(readings, SENSORS), "recent_vibration"]
            ),
            F.avg("days_since_last_failure").alias("mean_days_since_failure"),
        )
    )


def rank_by_expected_cost(predictions: DataFrame, failures: DataFrame) -> DataFrame:
    """Rank machines by their latest failure probability times their mean repair cost.

    Machines with no recorded repair costs fall back to the fleet-wide mean cost per failure.
    """
    latest_request = F.max(
        F.struct("request_time", "request_id", PROBABILITY, "risk_level")
    ).alias("request")
    latest_predictions = (
        keyed(predictions, "request_time")
        .groupBy(MACHINE_ID)
        .agg(latest_request)
        .select(MACHINE_ID, "request.*")
    )
    costs = failures.groupBy(MACHINE_ID).agg(
        F.count("*").alias("failure_count"), F.avg("repair_cost").alias("usual_cost")
    )
    mean_cost = F.coalesce(
        "usual_cost", F.lit(failures.agg(F.avg("repair_cost")).first()[0])
    )
    with_costs = latest_predictions.drop("request_time").join(costs, MACHINE_ID, "left")
    with_costs = with_costs.withColumns(
        {
            "failure_count": coalesce_zero("failure_count"),
            "usual_cost": mean_cost,
            "expected_cost": F.col(PROBABILITY) * mean_cost,
        }
    )
    return with_ranking(with_costs, "expected_cost", MACHINE_ID)
