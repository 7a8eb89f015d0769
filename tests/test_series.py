"""Chunking large groups must distribute the work across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.operators.frames import create_small_df, union_by_name
from millwright.operators.series import (
    ChunkedSeries,
    running_max,
    running_min,
    running_sum,
    with_ranking,
)
from tests.support import assert_same_table, physical_plan, settings, values

pytestmark = pytest.mark.usefixtures("small_pieces")


def make_skewed_df(spark, num_rows=600):
    """Return a DataFrame where half of the rows have a null key and most of those share one timestamp."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN null WHEN id % 3 = 0 THEN 'é\"\\\\' ELSE string(id % 17) END AS key",
        "TIMESTAMP_NTZ '2025-03-09 01:59:59.9999' + INTERVAL 1 MICROSECOND * if(id % 8 < 5, 0, hash(id) % 200) AS time",
        "if(id % 97 < 3, double(hash(id) % 1000), null) AS x",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_window_functions(spark, keys):
    df = make_skewed_df(spark)
    actual = ChunkedSeries.of(df, keys, ["time", "id"], history=2).accumulate(
        position=running_sum(F.lit(1)),
        total=running_sum("x", "all"),
        highest=running_max("x"),
        lowest_to_come=running_min("x", "future"),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = {
        "position": F.count("*").over(window),
        "total": F.sum("x").over(Window.partitionBy(*keys)),
        "highest": F.max("x").over(window),
        "lowest_to_come": F.min("x").over(
            window.rowsBetween(0, Window.unboundedFollowing)
        ),
    }
    assert actual.cuts is not None
    assert_same_table(actual.to_frame(), df.withColumns(expected))


def test_forward_fill_spans_all_null_chunks(spark):
    df = make_skewed_df(spark)
    expected = df.withColumn(
        "x", F.last("x", True).over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_table(
        ChunkedSeries.of(df, ["key"], ["time", "id"]).forward_fill(["x"]).to_frame(),
        expected,
    )


def test_history_spans_marker_only_chunks(spark):
    df = spark.range(40).selectExpr("id % 2 AS key", "id * 25 AS time", "id")
    markers = spark.range(1000).selectExpr("0L AS key", "id AS time", "1 AS events")
    series = ChunkedSeries.of(df, ["key"], ["time", "id"], history=3, markers=markers)
    series = series.accumulate(so_far=running_sum("events")).without_markers()

    window = Window.partitionBy("key").orderBy("time", "id")
    expected = (
        union_by_name([df, markers])
        .withColumn("so_far", F.sum("events").over(window))
        .dropna(subset="id")
    )
    assert_same_table(
        series.with_columns({"back": F.lag("id", 3).over(series.window)}).to_frame(),
        expected.withColumn("back", F.lag("id", 3).over(window)),
    )


def test_row_numbers_are_correct_across_hundreds_of_chunks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 150}):
        series = ChunkedSeries.of(spark.range(20_000), [], ["id"]).accumulate(
            position=running_sum(F.lit(1))
        )
        assert series.cuts.count > 512
        assert series.to_frame().filter("position = id + 1").count() == 20_000


def test_hot_key_is_spread_across_partitions(spark):
    series = ChunkedSeries.of(
        make_skewed_df(spark, 30_000), ["key"], ["time", "id"], history=5
    )
    partition_counts = series.frame.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < 30_000 * 0.3
    assert total_rows < 30_000 * 1.1


def test_row_windows_use_single_shuffle(spark):
    series = ChunkedSeries.of(make_skewed_df(spark), ["key"], ["time", "id"], history=1)
    plan = physical_plan(
        series.with_columns({"before": F.lag("x").over(series.window)}).to_frame()
    )
    assert plan.count("Exchange") == 1


def test_rejects_window_larger_than_history(spark):
    with pytest.raises(ValueError, match="history of 2"):
        ChunkedSeries.of(spark.range(3), [], ["id"], history=2).require_history(3)


def test_empty_input_returns_no_rows(spark):
    assert (
        ChunkedSeries.of(spark.range(0), [], ["id"])
        .accumulate(n=running_sum("id"))
        .to_frame()
        .collect()
        == []
    )


def test_ranking_puts_nulls_last_and_breaks_ties(spark):
    scores = [None, 1.0, 3.0, 1.0, -2.0, None, 0.0, 3.0, -0.0, 9.0]
    ranked = with_ranking(
        create_small_df(spark, list(enumerate(scores)), "id int, score double"),
        "score",
        "id",
    )
    assert values(ranked, "ranking", "id") == [9, 4, 2, 5, 8, 10, 6, 3, 7, 1]
