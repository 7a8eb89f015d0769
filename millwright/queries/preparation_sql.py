"""DuckDB reference SQL for the preparation queries."""

from millwright.queries.inputs_sql import (
    FEATURE_MATRIX_CTE,
    SAMPLE_FEATURES,
    unpivot_sql,
    expand_template,
    finite_or_null_sql,
    query,
    split_by_time_sql,
)

_ZERO_FILLED_CTE = f"zeroed AS (SELECT * REPLACE ({expand_template('coalesce(' + finite_or_null_sql('@') + ', 0) AS @')}) FROM sensor_readings)"

TEMPORAL_SPLIT = f"SELECT reading_id, reading_time, cutoff_time, split FROM {split_by_time_sql('sensor_readings')}"

SCALE_MINMAX = query(
    _ZERO_FILLED_CTE,
    f"""SELECT reading_id, {expand_template("coalesce((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0), 0) AS @")}
    FROM zeroed""",
)

SCALE_ON_TRAIN = query(
    _ZERO_FILLED_CTE,
    f"timed AS {split_by_time_sql('zeroed')}",
    f"""moments AS (
        SELECT {expand_template("avg(@) AS @_mean, CASE WHEN min(@) < max(@) THEN stddev_pop(@) END AS @_std")}
        FROM timed WHERE split = 'train')""",
    f"SELECT reading_id, split, {expand_template('coalesce((@ - @_mean) / @_std, 0) AS @')} FROM timed, moments",
)

ONE_HOT_ENCODE = """
    SELECT reading_id,
        coalesce(array_to_string([(equipment_type IS NOT DISTINCT FROM c)::INT FOR c IN categories], ''), '') AS flags,
        flags[2:] AS flags_drop_first, 'equipment_type_' || equipment_type AS hot_column
    FROM sensor_readings, (SELECT list_sort(list_distinct(list(equipment_type))) AS categories FROM sensor_readings)"""

LABEL_ENCODE = query(
    f"timed AS (SELECT *, coalesce(equipment_type, 'None') AS category FROM {split_by_time_sql('sensor_readings')})",
    """codes AS (
        SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS code
        FROM timed WHERE split = 'train' GROUP BY category)""",
    """SELECT reading_id, split, equipment_type, code AS equipment_type_encoded, code IS NULL AS unseen
    FROM timed LEFT JOIN codes USING (category)""",
)

MODEL_MATRIX = query(FEATURE_MATRIX_CTE, "SELECT * FROM matrix")

CLASS_BALANCE = query(
    FEATURE_MATRIX_CTE,
    "counts AS (SELECT split, label, count(*) AS row_count FROM matrix GROUP BY ALL)",
    """SELECT *, row_count / sum(row_count) OVER s AS share,
        sum(row_count) OVER s / (count(*) OVER s * row_count) AS balanced_weight,
        coalesce(sum(row_count * (1 - label)) OVER s / nullif(sum(row_count * label) OVER s, 0), 1) AS positive_weight
    FROM counts WINDOW s AS (PARTITION BY split)""",
)

SELECT_K_BEST = query(
    FEATURE_MATRIX_CTE,
    f"""centred AS (
        SELECT feature, label, x, avg(x) OVER c AS class_mean, avg(x) OVER (PARTITION BY feature) AS mean,
            min(x) OVER c < max(x) OVER c AS varies
        FROM {unpivot_sql("matrix", SAMPLE_FEATURES)} WHERE split = 'train' WINDOW c AS (PARTITION BY feature, label))""",
    """tested AS (
        SELECT feature, sum(pow(class_mean - mean, 2)) / (sum(pow(x - class_mean, 2)) / (count(*) - 2)) AS f_statistic
        FROM centred GROUP BY feature HAVING count(DISTINCT label) = 2 AND bool_or(varies))""",
    f"""SELECT *, (row_number() OVER (ORDER BY f_statistic DESC NULLS LAST, feature))::INT AS ranking,
        ranking <= 2 AS selected
    FROM (SELECT unnest({list(SAMPLE_FEATURES)}) AS feature) LEFT JOIN tested USING (feature)""",
)
