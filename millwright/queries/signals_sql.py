"""DuckDB SQL equivalents of the time-series feature queries."""

from itertools import combinations, permutations

from millwright.functions.times import CYCLE_LENGTHS
from millwright.operators.windows import LAGS, WINDOW_SIZES
from millwright.queries.inputs_sql import (
    FAILURES_CTE,
    SERIES_WINDOW_SPEC,
    MACHINE_ID_EXPR,
    READINGS_CTE,
    SCRUBBED_CTE,
    expand_template,
    finite_or_null_sql,
    hours_between_sql,
    query,
)
from millwright.schemas import SENSORS

KEY_COLUMNS = "reading_id, equipment_id, reading_time"

CALENDAR_EXPRS = """hour(reading_time)::INT AS hour, (isodow(reading_time) - 1)::INT AS day_of_week,
    day(reading_time)::INT AS day_of_month, month(reading_time)::INT AS month"""

_RATIO_TEMPLATES = {
    "div": "{a} / (nullif({b}, 0) + 1e-6)",
    "over": "coalesce({a} / (nullif({b}, 0) + 1e-9), 0)",
}


def trailing_window_sql(size: int, skipped: int = 0) -> str:
    return f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN {size - 1 + skipped} PRECEDING AND {skipped} PRECEDING)"


def rolling(template: str = "{value}", skipped: int = 0) -> str:
    """Build SQL for all rolling columns. The template may use the statistic's ``value``, ``frame`` and ``size``."""
    aggregates = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}

    def build_window_template(size: int) -> str:
        frame = trailing_window_sql(size, skipped)
        return ", ".join(
            f"{template.format(value=f'{function}(@) {frame}', frame=frame, size=size)} AS @_rolling_{name}_{size}"
            for name, function in aggregates.items()
        )

    return ", ".join(
        expand_template(build_window_template(size)) for size in WINDOW_SIZES
    )


def lag_features_sql(template: str = "{value}") -> str:
    """Build SQL for all lag, change and relative change columns."""

    def build_lag_template(offset: int) -> str:
        lag = f"lag(@, {offset}) OVER ({SERIES_WINDOW_SPEC})"
        exprs = {
            "lag": lag,
            "change": f"@ - {lag}",
            "pct_change": f"@ / nullif({lag}, 0) - 1",
        }
        return ", ".join(
            f"{template.format(value=expr)} AS @_{name}_{offset}"
            for name, expr in exprs.items()
        )

    return ", ".join(expand_template(build_lag_template(offset)) for offset in LAGS)


def calendar_features_sql(night_condition: str) -> str:
    return f"""{CALENDAR_EXPRS}, quarter(reading_time)::INT AS quarter, year(reading_time)::INT AS year,
        ({night_condition})::INT AS is_night, (day_of_week >= 5)::INT AS is_weekend"""


def interaction_features_sql(ratio_type: str) -> str:
    products = [f"{a} * {b} AS {a}_x_{b}" for a, b in combinations(SENSORS, 2)]
    ratios = [
        f"{_RATIO_TEMPLATES[ratio_type].format(a=a, b=b)} AS {a}_{ratio_type}_{b}"
        for a, b in permutations(SENSORS, 2)
    ]
    return ", ".join(products + ratios)


def labels(readings_table: str, failures_table: str, order_by: str) -> str:
    """Build a subquery that labels each reading with the first failure, by ``order_by``, in the next 24 hours."""
    return f"""(
        SELECT reading_id, (log_no IS NOT NULL)::INT AS failure_soon, log_no,
            {hours_between_sql("reading_time", "failure_timestamp")} AS time_to_failure, failure_type AS next_failure_type
        FROM {readings_table} r LEFT JOIN {failures_table} f ON r.equipment_id = f.equipment_id
            AND failure_timestamp BETWEEN reading_time AND reading_time + INTERVAL 24 HOUR
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY {order_by}) = 1)"""


def history(readings_table: str, failures_table: str, includes_now: bool) -> str:
    """Build a subquery with the days since the last failure and the trailing 30-day failure count per reading."""
    upper_bound_op, lower_bound_op = ("<=", ">") if includes_now else ("<", ">=")
    return f"""(
        SELECT reading_id, {hours_between_sql("max(failure_timestamp)", "reading_time")} / 24 AS days_since_last_failure,
            count(*) FILTER (failure_timestamp {lower_bound_op} reading_time - INTERVAL 30 DAY) AS failures_count_last_30days
        FROM {readings_table} r LEFT JOIN {failures_table} f
            ON r.equipment_id = f.equipment_id AND failure_timestamp {upper_bound_op} reading_time
        GROUP BY reading_id, reading_time)"""


NEAREST = "failure_timestamp, log_no"
LAST_LOGGED = "log_no DESC"
EARLY_NIGHT = "hour >= 18 OR hour < 6"
LATE_NIGHT = "hour >= 20 OR hour <= 6"

_TRAILING_WINDOW = trailing_window_sql(20)

TRAILING_ZSCORE_TEMPLATE = f"""CASE WHEN count(@) {_TRAILING_WINDOW} = 20 AND min(@) {_TRAILING_WINDOW} < max(@) {_TRAILING_WINDOW}
    THEN abs(@ - avg(@) {_TRAILING_WINDOW}) / stddev_samp(@) {_TRAILING_WINDOW} END"""

_ANOMALY_TEMPLATE = f"""CASE WHEN count(*) OVER (PARTITION BY equipment_id) >= 20
    THEN coalesce({TRAILING_ZSCORE_TEMPLATE}, 0) END AS @_anomaly"""

ANOMALY_EXPRS = f"""{expand_template(_ANOMALY_TEMPLATE)}, coalesce(({expand_template("@_anomaly", joint=" + ")}) / 4, 0) AS anomaly_score"""

_FULL_WINDOW_TEMPLATE = "CASE WHEN count(@) {frame} = {size} THEN {value} ELSE 0 END"

ROLLING_STATS = query(READINGS_CTE, f"SELECT {KEY_COLUMNS}, {rolling()} FROM readings")

ROLLING_STATS_PAST = query(
    READINGS_CTE, f"SELECT {KEY_COLUMNS}, {rolling(skipped=1)} FROM readings"
)

ROLLING_STATS_FULL = query(
    READINGS_CTE,
    f"SELECT {KEY_COLUMNS}, {rolling(_FULL_WINDOW_TEMPLATE)} FROM readings",
)

LAG_FEATURES = query(
    READINGS_CTE, f"SELECT {KEY_COLUMNS}, {lag_features_sql()} FROM readings"
)

LAG_FEATURES_FILLED = query(
    READINGS_CTE,
    f"SELECT {KEY_COLUMNS}, {lag_features_sql('coalesce({value}, 0)')} FROM readings",
)

_LABELLED_COLUMNS = f"{KEY_COLUMNS}, failure_soon, time_to_failure, next_failure_type, log_no AS next_failure_log_no"

LABEL_NEAREST_FAILURE = query(
    READINGS_CTE,
    FAILURES_CTE,
    f"""SELECT {_LABELLED_COLUMNS}, coalesce(time_to_failure > 0, false)::INT AS failure_within_24h
    FROM readings JOIN {labels("readings", "failures", NEAREST)} USING (reading_id)""",
)

LABEL_LAST_LOGGED_FAILURE = query(
    READINGS_CTE,
    FAILURES_CTE,
    f"SELECT {_LABELLED_COLUMNS} FROM readings JOIN {labels('readings', 'failures', LAST_LOGGED)} USING (reading_id)",
)

FAILURE_HISTORY = query(
    READINGS_CTE,
    FAILURES_CTE,
    f"""SELECT {KEY_COLUMNS}, days_since_last_failure, failures_count_last_30days
    FROM readings JOIN {history("readings", "failures", includes_now=True)} USING (reading_id)""",
)

SENSOR_INTERACTIONS = query(
    SCRUBBED_CTE,
    f"SELECT reading_id, {expand_template('@ * @ AS @_power_2')}, {interaction_features_sql('div')} FROM scrubbed",
)

CALENDAR_FEATURES = (
    f"SELECT reading_id, {calendar_features_sql(LATE_NIGHT)} FROM sensor_readings"
)

ANOMALY_SCORES = query(
    READINGS_CTE, f"SELECT {KEY_COLUMNS}, {ANOMALY_EXPRS} FROM readings"
)

_SAMPLE_NUMERIC_COLUMNS = (*SENSORS, "shaft_speed", "oil_level", "run_hours")

SCAN_TABLE_ANOMALIES = query(
    f"""samples AS (
        SELECT sample_id AS reading_id, {MACHINE_ID_EXPR} AS equipment_id, sample_time AS reading_time,
            {expand_template(finite_or_null_sql("@::DOUBLE") + " AS @", _SAMPLE_NUMERIC_COLUMNS)}
        FROM training_samples WHERE sample_time IS NOT NULL AND {MACHINE_ID_EXPR} IS NOT NULL)""",
    f"""SELECT reading_id AS sample_id, equipment_id, reading_time AS sample_time, {expand_template(_ANOMALY_TEMPLATE, _SAMPLE_NUMERIC_COLUMNS)},
        coalesce(({expand_template("@_anomaly", _SAMPLE_NUMERIC_COLUMNS, " + ")}) / 7, 0) AS anomaly_score
    FROM samples""",
)

_CYCLIC_EXPRS = ", ".join(
    f"{trig_function}(2 * pi() * {part} / {period}) AS {part}_{trig_function}"
    for part, period in CYCLE_LENGTHS.items()
    for trig_function in ("sin", "cos")
)

CYCLIC_ENCODING = f"SELECT *, {_CYCLIC_EXPRS} FROM (SELECT reading_id, {CALENDAR_EXPRS} FROM sensor_readings)"
