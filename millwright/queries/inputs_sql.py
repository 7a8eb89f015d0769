"""DuckDB CTEs and SQL helpers shared by the reference queries.

The SQL is written for clarity, with plain joins and windows, as an independent check of the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from millwright.schemas import SENSORS

SAMPLE_FEATURES = (*SENSORS, "shaft_speed", "oil_level", "run_hours", "under_load")

MACHINE_ID_EXPR = "try_cast(regexp_extract(equipment_id, '([0-9]+)$', 1) AS BIGINT)"
SERIES_WINDOW_SPEC = "PARTITION BY equipment_id ORDER BY reading_time, reading_id"


def expand_template(
    template: str, names: Iterable[object] = SENSORS, joint: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with the separator ``joint``."""
    return joint.join(template.replace("@", str(name)) for name in names)


def query(*parts: str) -> str:
    """Build a ``WITH`` query from CTEs followed by the final statement."""
    return f"WITH {', '.join(parts[:-1])}\n{parts[-1]}"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null_sql(f'try_cast(trim({expr}) AS DOUBLE)')} END"


def hours_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3.6e9"


def split_by_time_sql(table: str, time_column: str = "reading_time") -> str:
    """Build a subquery that adds ``cutoff_time`` and ``split``, dropping rows with a null timestamp."""
    return f"""(
        SELECT *, CASE WHEN {time_column} < cutoff_time THEN 'train' ELSE 'test' END AS split
        FROM {table}, (SELECT {time_column} AS cutoff_time FROM {table} WHERE {time_column} IS NOT NULL
                       QUALIFY row_number() OVER (ORDER BY {time_column}) - 1 = count(*) OVER () * 4 // 5)
        WHERE {time_column} IS NOT NULL)"""


def unpivot_sql(table: str, columns: Iterable[str] = SENSORS) -> str:
    """Build a subquery that unpivots columns into ``feature`` (name) and ``x`` (value), keeping only finite values."""
    union_sql = expand_template(
        f"SELECT *, '@' AS feature, @::DOUBLE AS x FROM {table}", columns, " UNION ALL "
    )
    return f"(SELECT * FROM ({union_sql}) WHERE isfinite(x))"


def ks_significance_sql(
    old_count: str = "old_count", new_count: str = "new_count"
) -> str:
    """Build the ``p_value`` and ``drifted`` expressions for a Kolmogorov-Smirnov ``statistic``."""
    scaled_statistic = f"(statistic * sqrt({old_count}::DOUBLE * {new_count} / ({old_count} + {new_count})))"
    series_sum = f"2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * pow({scaled_statistic}, 2)) FOR k IN range(1, 101)])"
    return f"""CASE WHEN {scaled_statistic} < 0.2 THEN 1 WHEN statistic IS NOT NULL THEN least(1, greatest(0, {series_sum})) END
        AS p_value, coalesce(p_value < 0.05, false) AS drifted"""


SCRUBBED_CTE = f"scrubbed AS (SELECT * REPLACE ({expand_template(finite_or_null_sql('@') + ' AS @')}) FROM sensor_readings)"

READINGS_CTE = f"""readings AS (
    SELECT reading_id, {MACHINE_ID_EXPR} AS equipment_id, reading_time, equipment_type, {expand_template(finite_or_null_sql("@") + " AS @")}
    FROM sensor_readings WHERE reading_time IS NOT NULL AND {MACHINE_ID_EXPR} IS NOT NULL)"""

FAILURES_CTE = f"""failures AS (
    SELECT * REPLACE ({MACHINE_ID_EXPR} AS equipment_id, {finite_or_null_sql("repair_duration")} AS repair_duration,
                      {finite_or_null_sql("repair_cost")} AS repair_cost)
    FROM failure_logs WHERE failure_timestamp IS NOT NULL AND {MACHINE_ID_EXPR} IS NOT NULL)"""

_IQR_FILTER_TEMPLATE = "CASE WHEN @ BETWEEN @_q1 - 1.5 * (@_q3 - @_q1) AND @_q3 + 1.5 * (@_q3 - @_q1) THEN @ END AS @"
_QUARTILES_TEMPLATE = "quantile_cont(@, 0.25) AS @_q1, quantile_cont(@, 0.75) AS @_q3"


def replace_outliers_ctes(table: str) -> str:
    """Build CTEs ending in ``clean_readings`` that replace IQR outliers by forward fill, falling back to the median."""
    return f"""
    fenced AS (SELECT r.* REPLACE ({expand_template(_IQR_FILTER_TEMPLATE)}) FROM {table} r, (SELECT {expand_template(_QUARTILES_TEMPLATE)} FROM {table})),
    carried AS (SELECT * REPLACE ({expand_template(f"last_value(@ IGNORE NULLS) OVER ({SERIES_WINDOW_SPEC}) AS @")}) FROM fenced),
    clean_readings AS (SELECT * REPLACE ({expand_template("coalesce(@, (SELECT median(@) FROM carried)) AS @")}) FROM carried)"""


CLEANED_READINGS_CTES = f"""{READINGS_CTE},
complete AS (
    SELECT * FROM (SELECT * REPLACE ({expand_template("coalesce(@, (SELECT median(@) FROM readings)) AS @")}) FROM readings)
    WHERE {expand_template("@ IS NOT NULL", joint=" AND ")}),
unrepeated AS (SELECT min(reading_id) AS reading_id, * EXCLUDE (reading_id) FROM complete GROUP BY ALL),
{replace_outliers_ctes("unrepeated")}"""

_REPAIR_COLUMNS = ("repair_duration", "repair_cost")
_IMPUTE_BY_TYPE_TEMPLATE = "coalesce(@, (SELECT median(o.@) FROM failures o WHERE o.failure_type = f.failure_type)) AS @"

CLEANED_TABLES_CTES = f"""{CLEANED_READINGS_CTES}, {FAILURES_CTE},
by_type AS (SELECT * REPLACE ({expand_template(_IMPUTE_BY_TYPE_TEMPLATE, _REPAIR_COLUMNS)}) FROM failures f),
priced AS (SELECT * REPLACE ({expand_template("coalesce(@, (SELECT median(@) FROM by_type)) AS @", _REPAIR_COLUMNS)}) FROM by_type),
distinct_failures AS (SELECT min(log_no) AS log_no, * EXCLUDE (log_no) FROM priced GROUP BY ALL),
clean_failures AS (SELECT * FROM distinct_failures WHERE equipment_id IN (SELECT equipment_id FROM clean_readings))"""

FEATURE_MATRIX_CTE = f"""matrix AS (
    SELECT sample_id, split, {expand_template(f"coalesce({finite_or_null_sql('@::DOUBLE')}, 0) AS @", SAMPLE_FEATURES)},
        CASE WHEN failure_within_24h = 1 THEN 1 ELSE 0 END AS label
    FROM {split_by_time_sql("training_samples", "sample_time")})"""

PREDICTION_LOG_CTES = "predictions AS (SELECT DISTINCT * FROM prediction_log), forecasts AS (SELECT DISTINCT * FROM forecast_log)"
