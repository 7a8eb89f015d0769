import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from millwright.functions import interactions, parsing, statistics, times
from millwright.functions.sql_text import number
from millwright.functions.values import finite, seeded_uniform
from millwright.operators.frames import create_small_df
from tests.plant import INF, NAN


def apply(spark, function, data_type, inputs):
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_machine_number_parses_trailing_ascii_digits(spark):
    cases = {"EQ007": 7, "A1B22": 22, " Süd/10023": 10023, "0" * 40 + "5": 5}
    cases |= dict.fromkeys(["EQ", "", None, "MX-1 ", "MX-1\n", "MX-１２", "9" * 19])
    assert apply(spark, parsing.machine_number, "string", cases) == list(cases.values())


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {" 1.5 ": 1.5, "+3": 3.0, "-.5": -0.5, "2.": 2.0, "1.2e+2": 120.0}
    cases |= dict.fromkeys(
        ["1,5", "3 kPa", "inf", "NaN", "1e999", "1d", "0x10", "", "\t1", None]
    )
    assert apply(spark, parsing.parse_number, "string", cases) == list(cases.values())


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    cases |= dict.fromkeys(["2025-02-30", "2025-3-9"])
    cases |= dict.fromkeys(
        ["2025-03-09 24:00:00", "2025-03-09 10:00", "2025-03-09 10:00:00Z"]
    )
    assert apply(spark, parsing.parse_time, "string", cases) == list(cases.values())


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert apply(spark, finite, "double", [1.0, NAN, INF, -INF, None]) == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_number_literals_preserve_full_precision(spark):
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, INF]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(number, numbers))}").first()) == numbers
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999999)
    micros = apply(
        spark, times.to_micros, "timestamp_ntz", [dst_gap_time, pre_epoch_time]
    )
    assert micros == [(dst_gap_time - datetime(1970, 1, 1)) // times.MICROSECOND, -1]
    assert (
        spark.range(1).select(times.from_micros(micros[0])).first()[0] == dst_gap_time
    )


def test_calendar_parts_start_the_week_on_monday(spark):
    sunday = datetime(2025, 3, 9, 2, 30)
    parts = apply(
        spark,
        lambda x: F.array(*times.calendar_parts(x).values()),
        "timestamp_ntz",
        [sunday],
    )
    assert parts == [[2, 6, 9, 3, 1, 2025]]
    assert apply(spark, times.week_start, "timestamp_ntz", [sunday]) == [
        date(2025, 3, 3)
    ]


@pytest.mark.parametrize(
    ("night", "expected"), [((20, 6), [1, 1, 0, 1]), ((18, 5), [1, 0, 1, 1])]
)
def test_night_flag_includes_start_and_end_hours(spark, night, expected):
    timestamps = [datetime(2025, 1, 6, hour, 59) for hour in (5, 6, 18, 20)]
    assert (
        apply(
            spark,
            lambda x: times.off_hours_flags(x, night)["is_night"],
            "timestamp_ntz",
            timestamps,
        )
        == expected
    )


def test_ratios_are_undefined_for_a_zero_divisor(spark):
    df = create_small_df(
        spark, [(3.0, 0.0), (3.0, -1e-6), (3.0, None)], "a double, b double"
    )
    ratio_cols = interactions.ratio_features(["a", "b"]) | interactions.ratio_features(
        ["a", "b"], interactions.RATIO_OR_ZERO
    )
    rows = df.withColumns(ratio_cols | interactions.power_features(["a"], 3)).collect()
    assert [row.a_div_b for row in rows] == [None, None, None]
    assert (
        rows[0].a_over_b,
        rows[2].a_over_b,
        rows[0].a_power_2,
        rows[0].a_power_3,
    ) == (0, 0, 9, 27)


def test_ks_p_value_follows_the_kolmogorov_distribution(spark):
    size = F.lit(200)
    actual = apply(
        spark,
        lambda x: statistics.ks_p_value(x, size, size),
        "double",
        [0.0, 0.13581, 0.16276, 1.0, None],
    )
    assert actual == [
        1,
        pytest.approx(0.05, abs=1e-4),
        pytest.approx(0.01, abs=1e-4),
        pytest.approx(0),
        None,
    ]


def test_relative_change_from_zero_is_infinite(spark):
    assert apply(
        spark,
        lambda x: statistics.relative_change(F.lit(0.0), x),
        "double",
        [0, -1, None],
    ) == [0, INF, None]


def test_seeded_numbers_are_uniform_and_differ_by_seed(spark):
    first = seeded_uniform(1, "id")
    second = seeded_uniform(2, "id")
    mean, std, correlation = (
        spark.range(50_000)
        .agg(F.avg(first), F.stddev(first), F.corr(first, second))
        .first()
    )
    assert (mean, std, correlation) == pytest.approx(
        (0.5, math.sqrt(1 / 12), 0), abs=0.02
    )
