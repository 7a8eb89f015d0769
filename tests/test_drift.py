import json
import math

import numpy as np
import pytest
from millwright.operators.frames import create_small_df
from millwright.queries import profiles
from millwright.queries.inputs_sql import MACHINE_ID_EXPR, unpivot_sql
from tests import plant
from tests.plant import NAN
from tests.support import run_sql, settings, write_tables


@pytest.fixture
def old_and_new(spark):
    old_rows = zip([1, 2, 3, 4], [0] * 4, "aabb", [1] * 4, [1] * 4, [1] * 4)
    new_rows = zip([3, 4, 5, 6], [0, 0, 0, 1], "aacc", "1111", [NAN] * 4)
    return (
        create_small_df(
            spark,
            list(old_rows),
            "x double, idle int, kind string, text double, gone double, only_old int",
        ),
        create_small_df(
            spark,
            list(new_rows),
            "x double, idle int, kind string, text string, gone double",
        ),
    )


def test_approx_profile_quantiles_are_within_rank_error(spark, tmp_path):
    folder = write_tables(tmp_path, sensor_readings=plant.readings())
    measurements_sql = f"SELECT equipment_type, feature, x, {MACHINE_ID_EXPR} AS machine FROM {unpivot_sql('sensor_readings')}"
    table = run_sql(measurements_sql, folder)
    groups = (
        table.to_pandas()
        .fillna({"equipment_type": "no type"})
        .groupby(["equipment_type", "feature"])
    )
    profile_rows = profiles.approx_sensor_profile(spark, folder).collect()
    assert len(profile_rows) == groups.ngroups
    for row in profile_rows:
        group = groups.get_group((row.equipment_type or "no type", row.sensor))
        assert (row.value_count, row.machine_count) == (
            len(group),
            group["machine"].nunique(),
        )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for quantile, estimate in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            assert (group["x"] < estimate).sum() <= (quantile + 0.001) * len(group) + 1
            assert (group["x"] <= estimate).sum() >= (quantile - 0.001) * len(group) - 1
