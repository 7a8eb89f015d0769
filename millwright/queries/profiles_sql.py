"""DuckDB SQL equivalents of the profiling queries."""

from millwright.queries.inputs_sql import (
    unpivot_sql,
    expand_template,
    finite_or_null_sql,
    query,
    split_by_time_sql,
)
from millwright.schemas import REPAIR_COLUMNS, SENSORS, TABLE_SCHEMAS


def _missing_counts_sql(table: str, column: str, data_type: str) -> str:
    is_nan, is_infinite = (
        (f"isnan({column})", f"isinf({column})")
        if data_type == "double"
        else ("false", "false")
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL OR {is_nan}) AS null_count, count(*) FILTER ({is_infinite}) AS infinite_count
        FROM {table}"""


def _numeric_profile_template(table: str) -> str:
    return f"""SELECT '@' AS feature, count(x) AS value_count, avg((x IS NULL)::INT) AS missing_share,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {finite_or_null_sql("@")} AS x FROM {table})"""


def _categorical_profile_template(table: str) -> str:
    return f"""SELECT '@' AS feature, @ AS category, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
        (SELECT avg((@ IS NULL)::INT) FROM {table}) AS missing_share, count(*) OVER () AS category_count
        FROM {table} WHERE @ IS NOT NULL GROUP BY @"""


_UNION_ALL = " UNION ALL "

_MISSING_COUNTS_PER_COLUMN = _UNION_ALL.join(
    _missing_counts_sql(table, *field.split())
    for table in ("sensor_readings", "failure_logs", "training_samples")
    for field in TABLE_SCHEMAS[table].split(",")
)

MISSING_REPORT = f"""
    SELECT *, (sum(null_count) OVER (PARTITION BY table_name))::BIGINT AS table_null_count,
        table_null_count > 0 AS table_has_nulls
    FROM ({_MISSING_COUNTS_PER_COLUMN})"""

NUMERIC_PROFILE = _UNION_ALL.join(
    [
        expand_template(
            _numeric_profile_template("sensor_readings"), SENSORS, _UNION_ALL
        ),
        expand_template(
            _numeric_profile_template("failure_logs"), REPAIR_COLUMNS, _UNION_ALL
        ),
    ]
)

CATEGORICAL_PROFILE = _UNION_ALL.join(
    [
        expand_template(
            _categorical_profile_template("sensor_readings"),
            ["equipment_id", "equipment_type"],
            _UNION_ALL,
        ),
        expand_template(
            _categorical_profile_template("failure_logs"),
            ["failure_type", "component_affected"],
            _UNION_ALL,
        ),
    ]
)

SENSOR_HISTOGRAMS = query(
    f"timed AS {split_by_time_sql('sensor_readings')}",
    f"cells AS {unpivot_sql('timed')}",
    """ranges AS (
        SELECT split, feature, min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
        FROM cells GROUP BY ALL)""",
    """binned AS (
        SELECT split, feature, least(floor(30 * (x - lo) / (hi - lo)) + 1, 30) AS bin_no, count(*) AS n
        FROM cells JOIN ranges USING (split, feature) GROUP BY ALL)""",
    """SELECT split, feature AS sensor, bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS lower_edge,
        lo + bin_no * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS value_count
    FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM ranges) LEFT JOIN binned USING (split, feature, bin_no)""",
)
