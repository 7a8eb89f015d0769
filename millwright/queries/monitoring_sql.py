"""DuckDB reference SQL for the monitoring queries."""

from millwright.queries.evaluation_sql import (
    CLASSIFICATION_METRICS,
    auc_metrics_sql,
    regression_metrics_sql,
    weighted_metrics_sql,
)
from millwright.queries.inputs_sql import (
    PREDICTION_LOG_CTES,
    unpivot_sql,
    expand_template,
    ks_significance_sql,
    query,
    split_by_time_sql,
)

_NUMERIC_FEATURES = [
    "temperature",
    "vibration",
    "amperage",
    "shaft_speed",
    "run_hours",
    "under_load",
]
_CATEGORICAL_FEATURES = ["equipment_id", "equipment_type"]


def ks_statistic_sql(pooled_table: str, group_keys: str) -> str:
    """Build a subquery for the per-group sample sizes and two-sample KS statistic of ``x``, split by ``is_new``."""
    return f"""(
        SELECT {group_keys}, old_count, new_count, max(abs(old_share - new_share)) AS statistic
        FROM (SELECT {group_keys}, (sum(olds) OVER g)::BIGINT AS old_count, (sum(news) OVER g)::BIGINT AS new_count,
                  sum(olds) OVER (g ORDER BY x) / nullif(old_count, 0) AS old_share,
                  sum(news) OVER (g ORDER BY x) / nullif(new_count, 0) AS new_share
              FROM (SELECT {group_keys}, x, count_if(NOT is_new)::DOUBLE AS olds, count_if(is_new)::DOUBLE AS news
                    FROM {pooled_table} GROUP BY ALL)
              WINDOW g AS (PARTITION BY {group_keys}))
        GROUP BY ALL)"""


def _relative_shift_sql(stat_name: str, agg_function: str) -> str:
    old_stat = f"{agg_function}(x) FILTER (NOT is_new)"
    new_stat = f"{agg_function}(x) FILTER (is_new)"
    return f"""CASE WHEN {old_stat} <> 0 THEN ({new_stat} - {old_stat}) / {old_stat} WHEN {old_stat} = {new_stat} THEN 0
        WHEN {old_stat} <> {new_stat} THEN 'inf'::DOUBLE END AS {stat_name}_shift"""


_CATEGORY_UNION_TEMPLATE = """SELECT '@' AS feature, @ AS category, false AS is_new FROM training_samples
    UNION ALL SELECT '@', @, true FROM scoring_requests"""

_CATEGORY_SHARES_CTE = f"""shares AS (
    SELECT *, {expand_template("@_rows / nullif(sum(@_rows) OVER f, 0) AS @_share", ["old", "new"])}
    FROM (SELECT feature, category, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
          FROM ({expand_template(_CATEGORY_UNION_TEMPLATE, _CATEGORICAL_FEATURES, " UNION ALL ")}) WHERE category IS NOT NULL GROUP BY ALL)
    WINDOW f AS (PARTITION BY feature))"""

_DRIFT_RESULTS_CTES = f"""{_CATEGORY_SHARES_CTE},
pooled AS (
    SELECT feature, x, false AS is_new FROM {unpivot_sql("training_samples", _NUMERIC_FEATURES)}
    UNION ALL SELECT feature, x, true FROM {unpivot_sql("scoring_requests", _NUMERIC_FEATURES)}),
shifts AS (
    SELECT feature, {_relative_shift_sql("mean", "avg")}, {_relative_shift_sql("median", "median")}, {_relative_shift_sql("std", "stddev_samp")}
    FROM pooled GROUP BY feature),
verdicts AS (
    SELECT feature, 'numeric' AS kind, statistic, {ks_significance_sql()}, mean_shift, median_shift, std_shift
    FROM (SELECT unnest({_NUMERIC_FEATURES}) AS feature)
        LEFT JOIN {ks_statistic_sql("pooled", "feature")} USING (feature) LEFT JOIN shifts USING (feature)
    UNION ALL BY NAME
    SELECT feature, 'categorical' AS kind, sqrt(sum(pow(new_share - old_share, 2))) AS statistic,
        coalesce(statistic > 0.2, false) AS drifted
    FROM (SELECT unnest({_CATEGORICAL_FEATURES}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature
    UNION ALL BY NAME SELECT 'pressure' AS feature, 'mixed' AS kind, false AS drifted)"""

DRIFT_REPORT = query(
    _DRIFT_RESULTS_CTES,
    """SELECT * EXCLUDE (drifted), drifted, avg(drifted::INT) OVER () AS drift_share, drift_share > 0.1 AS overall_drift
    FROM verdicts""",
)

TOP_DRIFTED_FEATURES = query(
    _DRIFT_RESULTS_CTES,
    """SELECT *, (row_number() OVER ranked)::INT AS ranking, drifted AND sum(drifted::INT) OVER ranked <= 5 AS in_top
    FROM (SELECT feature, kind, drifted, coalesce(1 - p_value, statistic) AS drift_score
          FROM verdicts WHERE statistic IS NOT NULL)
    WINDOW ranked AS (ORDER BY drift_score DESC, feature)""",
)

_IS_TOP_CATEGORY_TEMPLATE = "(@_rows > 0 AND row_number() OVER (PARTITION BY feature ORDER BY @_rows DESC, category) <= 10)"

TOP_CATEGORY_SHARES = query(
    _CATEGORY_SHARES_CTE,
    f"""SELECT feature, category, coalesce(old_share, 0) AS old_share, coalesce(new_share, 0) AS new_share
    FROM shares QUALIFY {expand_template(_IS_TOP_CATEGORY_TEMPLATE, ["old", "new"], " OR ")}""",
)

WEEKLY_SENSOR_DRIFT = query(
    f"timed AS {split_by_time_sql('sensor_readings')}",
    f"""cells AS (
        SELECT equipment_type, feature AS sensor, date_trunc('week', reading_time)::DATE AS week_start, x,
            split = 'test' AS is_new
        FROM {unpivot_sql("timed")})""",
    """pooled AS (
        SELECT w.*, x, is_new
        FROM (SELECT DISTINCT equipment_type, sensor, week_start FROM cells WHERE is_new) w JOIN cells c
            ON c.equipment_type IS NOT DISTINCT FROM w.equipment_type AND c.sensor = w.sensor
        WHERE NOT is_new OR c.week_start = w.week_start)""",
    f"SELECT *, {ks_significance_sql()} FROM {ks_statistic_sql('pooled', 'equipment_type, sensor, week_start')}",
)


def _classification_metrics_sql(table: str, group_keys: list[str]) -> str:
    keys_sql = ", ".join(group_keys)
    labelled_sql = f"(SELECT * FROM {table} WHERE y_true + y_pred IS NOT NULL)"
    return f"""(
        SELECT w.* EXCLUDE (is_binary), CASE WHEN is_binary THEN auc END AS auc_roc
        FROM {weighted_metrics_sql(labelled_sql, keys_sql)} w LEFT JOIN {auc_metrics_sql(labelled_sql, keys_sql)} a
            ON {expand_template("w.@ IS NOT DISTINCT FROM a.@", group_keys, " AND ")})"""


_HISTORY_CTES = f"""{PREDICTION_LOG_CTES},
daily AS (SELECT *, predicted_at::DATE::TIMESTAMP AS recorded_at FROM predictions WHERE predicted_at IS NOT NULL),
history AS (
    SELECT record_id, model_id, dataset_name, recorded_at, sample_size, metrics.* FROM performance_history
    UNION ALL SELECT NULL, * FROM {_classification_metrics_sql("daily", ["model_id", "dataset_name", "recorded_at"])})"""

TRACK_PERFORMANCE = query(_HISTORY_CTES, "SELECT * FROM history")

METRIC_TREND = query(
    _HISTORY_CTES,
    """SELECT model_id, dataset_name, date_trunc('week', recorded_at)::DATE AS week_start, count(*) AS record_count,
        avg(weighted_f1) AS mean_f1, min(weighted_f1) AS min_f1, max(weighted_f1) AS max_f1, baseline
    FROM history LEFT JOIN (SELECT * FROM metric_baselines WHERE metric = 'f1' AND isfinite(baseline)) USING (model_id)
    WHERE isfinite(weighted_f1) GROUP BY ALL""",
)


def period_metrics_ctes(period_expr: str) -> str:
    """Build CTEs ending in ``measured`` that compute every metric per model and period."""
    return f"""{PREDICTION_LOG_CTES},
    predictions_by_period AS (SELECT *, {period_expr} AS period FROM predictions WHERE period IS NOT NULL),
    forecasts_by_period AS (SELECT *, {period_expr} AS period FROM forecasts WHERE period IS NOT NULL),
    measured AS (
        SELECT model_id, period, unnest({["accuracy", *CLASSIFICATION_METRICS, "auc_roc"]}) AS metric,
            unnest([accuracy, {expand_template("weighted_@", CLASSIFICATION_METRICS)}, auc_roc]) AS current_value
        FROM {_classification_metrics_sql("predictions_by_period", ["model_id", "period"])}
        UNION ALL SELECT model_id, period, unnest(['mse', 'rmse', 'mae', 'r2']), unnest([mse, rmse, mae, r2])
        FROM {regression_metrics_sql("forecasts_by_period", "model_id, period")})"""


DEGRADATION_EXPRS = """metric, baseline, current_value,
    (current_value - baseline) * CASE WHEN metric IN ('mse', 'rmse', 'mae') THEN -1 ELSE 1 END AS difference,
    CASE WHEN baseline = 0 THEN 'inf'::DOUBLE ELSE difference / baseline END AS relative_difference,
    difference < 0 AND abs(relative_difference) > 0.1 AS degraded"""

DEGRADATION_ALERTS = query(
    period_metrics_ctes("date_trunc('week', predicted_at)::DATE"),
    f"""SELECT *, bool_or(degraded) OVER (PARTITION BY model_id, week_start) AS has_degradation
    FROM (SELECT model_id, period AS week_start, {DEGRADATION_EXPRS}
          FROM measured JOIN metric_baselines USING (model_id, metric)
          WHERE current_value IS NOT NULL AND isfinite(baseline))""",
)

COMPARE_WITH_BASELINE = query(
    period_metrics_ctes("dataset_name"),
    "levels AS (SELECT model_id, metric, current_value AS baseline FROM measured WHERE period = 'validation')",
    f"""SELECT model_id, {DEGRADATION_EXPRS} FROM measured JOIN levels USING (model_id, metric)
    WHERE period = 'production' AND current_value + baseline IS NOT NULL""",
)
