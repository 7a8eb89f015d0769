"""DuckDB reference SQL for the fleet queries."""

from millwright.queries.features_sql import PAST_ONLY_CTES
from millwright.queries.inputs_sql import (
    CLEANED_TABLES_CTES,
    PREDICTION_LOG_CTES,
    MACHINE_ID_EXPR,
    expand_template,
    hours_between_sql,
    query,
)
from millwright.queries.scoring_sql import RISK_CTES

PRE_FAILURE_CONTRAST = query(
    PAST_ONLY_CTES,
    f"""SELECT equipment_id, failure_soon, count(*) AS reading_count, {expand_template("avg(@) AS mean_@")},
        avg(vibration_rolling_mean_5) AS mean_recent_vibration, avg(days_since_last_failure) AS mean_days_since_failure
    FROM augmented GROUP BY ALL""",
)

FAILURE_WARNING_LEAD_TIME = query(
    CLEANED_TABLES_CTES,
    PREDICTION_LOG_CTES,
    f"""calls AS (
        SELECT {MACHINE_ID_EXPR} AS machine, predicted_at, y_pred FROM predictions WHERE dataset_name = 'production')""",
    f"""SELECT log_no, equipment_id, failure_timestamp, count(predicted_at) AS prediction_count,
        count(*) FILTER (y_pred > 0) AS warning_count, min(predicted_at) FILTER (y_pred > 0) AS first_warning_at,
        {hours_between_sql("first_warning_at", "failure_timestamp")} AS lead_hours, warning_count > 0 AS warned
    FROM clean_failures LEFT JOIN calls ON machine = equipment_id
        AND predicted_at >= failure_timestamp - INTERVAL 24 HOUR AND predicted_at < failure_timestamp
    GROUP BY log_no, equipment_id, failure_timestamp""",
)

FLEET_RISK_RANKING = query(
    CLEANED_TABLES_CTES,
    RISK_CTES,
    f"""latest AS (
        SELECT {MACHINE_ID_EXPR} AS machine, request_id, failure_probability, risk_level
        FROM risks WHERE request_time IS NOT NULL AND machine IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY machine ORDER BY request_time DESC, request_id DESC) = 1)""",
    """costed AS (
        SELECT machine AS equipment_id, request_id, failure_probability, risk_level, count(log_no) AS failure_count,
            coalesce(avg(repair_cost), (SELECT avg(repair_cost) FROM clean_failures)) AS usual_cost
        FROM latest LEFT JOIN clean_failures f ON machine = f.equipment_id
        GROUP BY machine, request_id, failure_probability, risk_level)""",
    """SELECT *, failure_probability * usual_cost AS expected_cost,
        row_number() OVER (ORDER BY expected_cost DESC NULLS LAST, equipment_id) AS ranking
    FROM costed""",
)
