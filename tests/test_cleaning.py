import pytest

from millwright.operators import cleaning, outliers
from millwright.operators.frames import create_small_df
from millwright.plans import clean
from millwright.plans.clean import FailureCleaner, ReadingCleaner
from millwright.schemas import TABLE_SCHEMAS
from millwright.workspace import materialize
from tests.plant import INF, NAN
from tests.support import timestamp_at, make_dataframe, physical_plan, values

SINGLE_SENSOR_SCHEMA = "reading_id bigint, equipment_id string, reading_time timestamp_ntz, temperature double"


def make_temperature_readings(spark, temperatures, times=None):
    times = range(len(temperatures)) if times is None else times
    return create_small_df(
        spark,
        [
            (i, "EQ1", timestamp_at(t), x)
            for i, (t, x) in enumerate(zip(times, temperatures))
        ],
        SINGLE_SENSOR_SCHEMA,
    )


def test_outliers_are_forward_filled_then_median_imputed(spark):
    cleaner = ReadingCleaner(
        make_temperature_readings(spark, [100, 1, 2, 3, 4, 5, 6, 7, 200])
    )
    assert cleaner.fences == {"temperature": (-3, 13)}
    assert values(cleaner.table, "temperature") == [4.5, 1, 2, 3, 4, 5, 6, 7, 7]


def test_removes_duplicates_created_by_imputation(spark):
    cleaner = ReadingCleaner(
        make_temperature_readings(spark, [1, INF, 2, 3, 2], times=[0, 1, 1, 1, 2])
    )
    assert values(cleaner.table, "reading_id") == [0, 1, 3, 4]
    counts = {row.measure: row.amount for row in cleaner.counts().collect()}
    assert (
        counts["rows_complete"],
        counts["rows_final"],
        counts["missing_temperature"],
    ) == (5, 4, 1)


@pytest.mark.parametrize(("copies", "stored"), [(2, 0), (400, 1)])
def test_shuffles_once_unless_timestamps_are_skewed(
    spark, small_pieces, monkeypatch, copies, stored
):
    plans = []
    monkeypatch.setattr(
        clean,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    temperatures = [1e6 if 100 <= i < 160 else float(i % 50) for i in range(400)]
    cleaner = ReadingCleaner(
        make_temperature_readings(
            spark,
            temperatures * 2 + [7.0] * copies,
            list(range(400)) * 2 + [7] * copies,
        )
    )
    assert values(cleaner.table, "temperature") == [
        49 if x == 1e6 else x for x in temperatures
    ]

    above_cache, below_cache = plans[0].split("InMemoryRelation", 1)
    assert "Window" in above_cache and "Exchange" not in above_cache
    final_plan = below_cache.split("== Initial Plan ==")[0]
    assert (final_plan.count("Exchange"), final_plan.count("Scan ExistingRDD")) == (
        1,
        stored,
    )


def test_cleans_new_data_with_fitted_statistics(spark):
    fitted_stats = ReadingCleaner(
        make_temperature_readings(spark, [1, 2, 3, 4, 5])
    ).statistics
    restored_stats = type(fitted_stats).from_table(fitted_stats.to_table(spark))
    assert values(
        restored_stats.repair(make_temperature_readings(spark, [90, 5, 91, None])),
        "temperature",
    ) == [3, 5, 5, 3]


def test_string_columns_are_parsed_leniently(spark):
    rows = [
        (1, "EQ1", "2025-01-06", "4"),
        (2, "EQ1", "soon", "9"),
        (3, "EQ1", "2025-01-07", "ERR"),
    ]
    raw_df = create_small_df(
        spark,
        rows,
        "reading_id int, equipment_id string, reading_time string, pressure string",
    )
    assert values(ReadingCleaner(raw_df).table, "pressure") == [4, 4]


def make_failure_logs(spark, costs):
    base_row = {"equipment_id": "EQ001", "failure_timestamp": timestamp_at()}
    rows = [
        base_row
        | {
            "log_no": i,
            "failure_id": str(i),
            "failure_type": failure_type,
            "repair_cost": cost,
        }
        for i, (failure_type, cost) in enumerate(costs)
    ]
    return make_dataframe(spark, TABLE_SCHEMAS["failure_logs"], rows)


def test_global_median_is_computed_after_imputing_by_type(spark, no_broadcasts):
    costs = [
        ("a", 10),
        ("a", None),
        ("a", NAN),
        ("b", 40),
        ("b", 60),
        ("c", None),
        (None, None),
    ]
    cleaned_df = FailureCleaner(
        make_failure_logs(spark, costs), make_temperature_readings(spark, [1])
    ).table
    assert values(cleaned_df, "repair_cost", "log_no") == [10, 10, 10, 40, 60, 10, 10]
    assert set(values(cleaned_df, "repair_duration", "log_no")) == {None}


def test_all_missing_sensor_drops_all_readings_and_failures(spark):
    raw_df = make_temperature_readings(spark, [None, NAN])
    assert ReadingCleaner(raw_df).table.count() == 0
    assert (
        FailureCleaner(make_failure_logs(spark, [("a", 1)]), raw_df).table.count() == 0
    )


def test_machine_ids_are_broadcast_only_below_threshold(spark, request):
    failures_df = spark.range(10).toDF("equipment_id")
    assert "BroadcastHashJoin" in physical_plan(
        cleaning.known_failures(failures_df, cleaning.distinct_machines(failures_df))
    )
    request.getfixturevalue("no_broadcasts")
    assert "Broadcast" not in physical_plan(
        cleaning.known_failures(failures_df, cleaning.distinct_machines(failures_df))
    )


def test_outlier_method_and_threshold_are_configurable(spark):
    readings_df = make_temperature_readings(spark, [1, 2, 3, 4, 40, INF, None])

    def find_outliers(*args):
        return values(
            outliers.list_outliers(readings_df, ["reading_id"], ["temperature"], *args),
            "sensor_value",
        )

    assert (
        find_outliers(["iqr"]),
        find_outliers(["zscore"]),
        find_outliers(["zscore"], 1.5),
    ) == ([40], [], [40])
    with pytest.raises(ValueError, match="zscore, iqr"):
        find_outliers(["mad"])


def test_flags_only_injected_anomaly(spark):
    flagged_df = outliers.flag_anomalies(
        make_temperature_readings(spark, [36, 37, 100, 38, 36]),
        "reading_id",
        ["temperature"],
        0.2,
    )
    assert values(flagged_df, "anomaly_flag") == [1, 1, -1, 1, 1]


def test_anomaly_ties_are_broken_by_arrival_order(spark):
    flagged_df = outliers.flag_anomalies(
        make_temperature_readings(spark, [0.1] * 11), "reading_id", ["temperature"], 0.2
    )
    assert values(flagged_df, "anomaly_flag") == [-1] * 2 + [1] * 9
