"""DuckDB SQL equivalents of the cleaning queries."""

from millwright.queries.inputs_sql import (
    CLEANED_READINGS_CTES,
    CLEANED_TABLES_CTES,
    FAILURES_CTE,
    READINGS_CTE,
    SCRUBBED_CTE,
    unpivot_sql,
    expand_template,
    query,
    replace_outliers_ctes,
)

_ZSCORES_CTE = f"""scored AS (
    SELECT reading_id, feature, x,
        CASE WHEN min(x) OVER f < max(x) OVER f THEN abs(x - avg(x) OVER f) / stddev_samp(x) OVER f END AS zscore,
        quantile_cont(x, 0.25) OVER f AS q1, quantile_cont(x, 0.75) OVER f AS q3
    FROM {unpivot_sql("sensor_readings")} WINDOW f AS (PARTITION BY feature))"""

CLEAN_READINGS = query(CLEANED_READINGS_CTES, "SELECT * FROM clean_readings")

CLEAN_FAILURES = query(CLEANED_TABLES_CTES, "SELECT * FROM clean_failures")

CLEANING_REPORT = query(
    CLEANED_TABLES_CTES,
    f"""SELECT 'readings' AS table_name, 'rows_raw' AS measure, count(*) AS amount FROM sensor_readings
    UNION ALL SELECT 'readings', 'rows_keyed', count(*) FROM readings
    UNION ALL SELECT 'readings', 'rows_complete', count(*) FROM complete
    UNION ALL SELECT 'readings', 'rows_final', count(*) FROM clean_readings
    {expand_template("UNION ALL SELECT 'readings', 'missing_@', count(*) - count(@) FROM readings", joint=" ")}
    {expand_template("UNION ALL SELECT 'readings', 'outliers_@', count(*) - count(@) FROM fenced", joint=" ")}
    UNION ALL SELECT 'failures', 'rows_raw', count(*) FROM failure_logs
    UNION ALL SELECT 'failures', 'rows_keyed', count(*) FROM failures
    UNION ALL SELECT 'failures', 'rows_distinct', count(*) FROM distinct_failures
    UNION ALL SELECT 'failures', 'rows_orphan', count(*) FROM distinct_failures ANTI JOIN clean_failures USING (log_no)
    UNION ALL SELECT 'failures', 'rows_final', count(*) FROM clean_failures""",
)

IMPUTE_MEAN = query(
    SCRUBBED_CTE,
    f"""SELECT reading_id, {expand_template("coalesce(s.@, avg(s.@) OVER ()) AS @")},
        {expand_template("(s.@ IS NULL)::INT", joint=" + ")} AS missing_count
    FROM scrubbed s""",
)

IMPUTE_MEDIAN = query(
    SCRUBBED_CTE,
    f"SELECT reading_id, {expand_template('coalesce(@, median(@) OVER ()) AS @')} FROM scrubbed",
)

IMPUTE_REPAIR_FIGURES = query(
    CLEANED_TABLES_CTES,
    "SELECT log_no, failure_type, repair_duration, repair_cost FROM priced",
)

DEDUPLICATE_READINGS = "SELECT min(reading_id) AS reading_id, * EXCLUDE (reading_id) FROM sensor_readings GROUP BY ALL"

REPAIR_OUTLIERS = query(
    READINGS_CTE,
    replace_outliers_ctes("readings"),
    "SELECT * EXCLUDE (equipment_type) FROM clean_readings",
)

DETECT_OUTLIERS = query(
    _ZSCORES_CTE,
    """SELECT reading_id, feature AS sensor, x AS sensor_value, zscore, coalesce(zscore > 3, false) AS by_zscore,
        x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS by_iqr
    FROM scored WHERE by_zscore OR by_iqr""",
)

FLAG_ANOMALIES = query(
    _ZSCORES_CTE,
    """extremes AS (
        SELECT reading_id, coalesce(max(zscore), 0) AS extremeness
        FROM sensor_readings LEFT JOIN scored USING (reading_id) GROUP BY ALL)""",
    """SELECT *, CASE WHEN row_number() OVER (ORDER BY extremeness DESC, reading_id) <= count(*) OVER () // 5
                      THEN -1 ELSE 1 END AS anomaly_flag
    FROM extremes""",
)

FORWARD_FILL_UNKEYED = query(
    SCRUBBED_CTE,
    f"""SELECT reading_id, reading_time,
        {expand_template("last_value(@ IGNORE NULLS) OVER (ORDER BY reading_time, reading_id) AS @")}
    FROM scrubbed WHERE reading_time IS NOT NULL""",
)

KNOWN_FAILURES = query(
    READINGS_CTE,
    FAILURES_CTE,
    """SELECT log_no, failure_id, equipment_id, failure_timestamp, failure_type
    FROM failures SEMI JOIN readings USING (equipment_id)""",
)

ORPHAN_FAILURES = query(
    READINGS_CTE,
    FAILURES_CTE,
    """SELECT log_no, failure_id, equipment_id, failure_timestamp, failure_type
    FROM failures ANTI JOIN readings USING (equipment_id)""",
)
