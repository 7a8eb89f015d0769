"""Salted joins must return the same rows as unsalted joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from millwright.operators.frames import join_null_safe, create_small_df
from millwright.operators.lookups import LookupTable
from tests.support import physical_plan, settings


def collect_sorted(df):
    return sorted(map(repr, df.collect()))


def make_skewed_df(spark, num_rows):
    """Return a DataFrame where a third of the rows have hot key 7 and the rest use their ID as the key."""
    return spark.range(num_rows).select(
        "id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")
    )


@pytest.mark.usefixtures("salted_joins")
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    keys = [1] * 60 + [None] * 50 + [2] * 40 + [3, 4, 2**40]
    left = [(key, i // 2, {"a": 1}) for i, key in enumerate(keys)]
    left = create_small_df(spark, left, "key bigint, no int, tags map<string, int>")
    lookup_df = create_small_df(
        spark,
        [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (9, "e")],
        "key int, name string",
    )
    joined = LookupTable.of(lookup_df).join(left, ["key"], how, null_safe=null_safe)
    expected = (
        join_null_safe(left, lookup_df, ["key"], how)
        if null_safe
        else left.join(lookup_df, "key", how)
    )
    assert "_salt" in physical_plan(joined)
    assert collect_sorted(joined) == collect_sorted(expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_is_spread_across_partitions_without_aqe(spark):
    def max_partition_rows(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        skewed_df = make_skewed_df(spark, 600_000)
        lookup_df = spark.range(600_000).toDF("key")
        assert max_partition_rows(skewed_df.join(lookup_df, "key")) > 200_000
        assert (
            max_partition_rows(LookupTable.of(lookup_df).join(skewed_df, ["key"]))
            < 60_000
        )


@pytest.mark.usefixtures("small_pieces")
def test_small_table_is_broadcast_without_salting(spark):
    plan = physical_plan(
        LookupTable.of(spark.range(10).toDF("key")).join(
            make_skewed_df(spark, 900), ["key"], "left"
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.usefixtures("salted_joins")
@pytest.mark.parametrize("rows", [0, 500])
def test_uniform_keys_and_empty_tables_are_not_salted(spark, rows):
    joined = LookupTable.of(spark.range(100).toDF("key")).join(
        spark.range(rows).toDF("key"), ["key"]
    )
    assert "_salt" not in physical_plan(joined) and joined.count() == min(rows, 100)
