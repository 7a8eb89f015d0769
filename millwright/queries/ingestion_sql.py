"""DuckDB reference SQL for the ingestion queries."""

from millwright.queries.inputs_sql import (
    SERIES_WINDOW_SPEC,
    MACHINE_ID_EXPR,
    READINGS_CTE,
    parse_decimal_sql,
    expand_template,
    query,
)
from millwright.schemas import SENSORS
from millwright.sources.gateway import UPLOAD_HEADER

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)
_CSV_FIELD_PATTERN = '("[^"]*"|[^,]*),'
_SENSOR_FIELDS = list(enumerate(SENSORS, start=4))

_UPLOADS_CTES = f"""fields AS (
    SELECT *, [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS found
    FROM sensor_file_lines WHERE line_text NOT IN ('', '{UPLOAD_HEADER}')),
typed AS (
    SELECT file_name, line_no, CASE WHEN len(found) = 7 THEN found END AS f,
        CASE WHEN regexp_full_match(f[1], '{_TIMESTAMP_PATTERN}') THEN try_cast(f[1] AS TIMESTAMP) END AS reading_time,
        f[2] AS equipment_id, f[3] AS equipment_type,
        {", ".join(f"{parse_decimal_sql(f'f[{index}]')} AS {name}" for index, name in _SENSOR_FIELDS)}
    FROM fields),
uploads AS (
    SELECT file_name, line_no,
        CASE WHEN f IS NULL THEN 'malformed' WHEN reading_time IS NULL THEN 'bad_time'
             WHEN {" OR ".join(f"f[{index}] IS NOT NULL AND {name} IS NULL" for index, name in _SENSOR_FIELDS)}
             THEN 'bad_number' ELSE 'ok' END AS status,
        * EXCLUDE (file_name, line_no, f)
    FROM typed)"""

LOAD_SENSOR_FILES = query(_UPLOADS_CTES, "SELECT * FROM uploads")

MERGE_SENSOR_FILES = query(
    READINGS_CTE,
    _UPLOADS_CTES,
    f"""versions AS (
        SELECT * FROM readings UNION ALL BY NAME
        SELECT * REPLACE ({MACHINE_ID_EXPR} AS equipment_id) FROM uploads
        WHERE reading_time IS NOT NULL AND {MACHINE_ID_EXPR} IS NOT NULL)""",
    f"""SELECT equipment_id, reading_time, equipment_type, {expand_template("@")},
        CASE WHEN file_name IS NULL THEN 'kept' WHEN count(reading_id) OVER instant > 0 THEN 'updated'
             ELSE 'inserted' END AS outcome,
        file_name
    FROM versions WINDOW instant AS (PARTITION BY equipment_id, reading_time)
    QUALIFY row_number() OVER (instant ORDER BY file_name DESC NULLS LAST, line_no DESC, reading_id DESC) = 1""",
)

SORT_SERIES = query(
    READINGS_CTE,
    f"""SELECT reading_id, equipment_id, reading_time, row_number() OVER ({SERIES_WINDOW_SPEC}) AS series_position,
        equipment_type, {expand_template("@")}
    FROM readings""",
)
