"""DuckDB reference SQL for the augmentation and feature queries."""

from collections.abc import Collection
from itertools import combinations, permutations

from millwright.operators.windows import LAGS, ROLLING_STATISTICS, WINDOW_SIZES
from millwright.plans.augment import INCLUSIVE, PAST_ONLY, UNLABELLED
from millwright.queries.features import overview_columns
from millwright.queries.inputs_sql import (
    CLEANED_READINGS_CTES,
    CLEANED_TABLES_CTES,
    unpivot_sql,
    expand_template,
    query,
    split_by_time_sql,
)
from millwright.queries.signals_sql import (
    EARLY_NIGHT,
    LAST_LOGGED,
    LATE_NIGHT,
    NEAREST,
    calendar_features_sql,
    history,
    interaction_features_sql,
    labels,
    lag_features_sql,
    rolling,
)
from millwright.schemas import SENSORS


def get_numeric_feature_columns(ratio_infix: str) -> list[str]:
    """Return the numeric column names of an augmented table, excluding IDs and labels."""
    return [
        *SENSORS,
        *"hour day_of_week day_of_month month quarter year is_night is_weekend".split(),
        *(
            f"{s}_rolling_{name}_{size}"
            for size in WINDOW_SIZES
            for s in SENSORS
            for name in ROLLING_STATISTICS
        ),
        *(
            f"{s}_{name}_{k}"
            for k in LAGS
            for s in SENSORS
            for name in ("lag", "change", "pct_change")
        ),
        "days_since_last_failure",
        "failures_count_last_30days",
        *(f"{a}_x_{b}" for a, b in combinations(SENSORS, 2)),
        *(f"{a}_{ratio_infix}_{b}" for a, b in permutations(SENSORS, 2)),
    ]


def _augmented_ctes(
    night_condition: str,
    window_offset: int,
    failure_order: str,
    include_current: bool,
    ratio_infix: str,
) -> str:
    return f"""{CLEANED_TABLES_CTES}, augmented AS MATERIALIZED (
        SELECT * EXCLUDE (log_no), {calendar_features_sql(night_condition)}, {rolling(skipped=window_offset)}, {lag_features_sql()}, {interaction_features_sql(ratio_infix)}
        FROM clean_readings
            JOIN {labels("clean_readings", "clean_failures", failure_order)} USING (reading_id)
            JOIN {history("clean_readings", "clean_failures", include_current)} USING (reading_id))"""


def _standardised_ctes(ratio_infix: str, unscaled_columns: Collection[str] = ()) -> str:
    columns = [
        name
        for name in get_numeric_feature_columns(ratio_infix)
        if name not in unscaled_columns
    ]
    moment_exprs = expand_template(
        "avg(@) AS @_mean, CASE WHEN min(@) < max(@) THEN stddev_pop(@) END AS @_std",
        columns,
    )
    return f"""zeroed AS MATERIALIZED (SELECT * REPLACE ({expand_template("coalesce(@, 0)::DOUBLE AS @", columns)}) FROM augmented),
    standardised AS MATERIALIZED (
        SELECT z.* REPLACE ({expand_template("coalesce((@ - @_mean) / @_std, 0) AS @", columns)})
        FROM zeroed z, (SELECT {moment_exprs} FROM zeroed))"""


PAST_ONLY_CTES = _augmented_ctes(EARLY_NIGHT, 1, NEAREST, False, "div")
INCLUSIVE_CTES = f"{_augmented_ctes(LATE_NIGHT, 0, LAST_LOGGED, True, 'over')}, {_standardised_ctes('over')}"
_FLAG_COLUMNS = ("is_night", "is_weekend")
UNLABELLED_CTES = f"{_augmented_ctes(EARLY_NIGHT, 0, NEAREST, False, 'div')}, {_standardised_ctes('div', _FLAG_COLUMNS)}"

AUGMENT_PAST_ONLY = query(
    PAST_ONLY_CTES,
    f"SELECT {expand_template('@', overview_columns(PAST_ONLY))} FROM augmented",
)

AUGMENT_INCLUSIVE = query(
    INCLUSIVE_CTES,
    f"SELECT {expand_template('@', overview_columns(INCLUSIVE))} FROM standardised",
)

AUGMENT_UNLABELLED = query(
    UNLABELLED_CTES,
    f"SELECT {expand_template('@', overview_columns(UNLABELLED))} FROM standardised",
)

FEATURE_REPORT = query(
    INCLUSIVE_CTES,
    f"""timed AS (
        SELECT *, count(*) OVER (PARTITION BY equipment_id) < 20 AS is_short FROM {split_by_time_sql("augmented")})""",
    """SELECT cutoff_time,
        count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
        count(*) AS total_rows,
        (165 + count(DISTINCT equipment_type) FILTER (split = 'train')
             + count(DISTINCT next_failure_type) FILTER (split = 'train'))::INT AS column_count,
        100 * 4 * avg(is_short::INT) / column_count AS null_cell_pct,
        4 AS polynomial_columns, 25 AS pca_columns, 'failure_soon' AS target
    FROM timed GROUP BY cutoff_time""",
)

_NUMERIC_COLUMNS = [
    *get_numeric_feature_columns("div"),
    "failure_soon",
    "time_to_failure",
]

# Append an all-null row so every column pair appears even with no readings. It does not affect the pair counts.
CORRELATION_MATRIX = query(
    PAST_ONLY_CTES,
    f"""cells AS MATERIALIZED (
        SELECT reading_id, unnest(range({len(_NUMERIC_COLUMNS)})) AS place, unnest([{expand_template("@::DOUBLE", sorted(_NUMERIC_COLUMNS))}]) AS x
        FROM (SELECT * FROM augmented UNION ALL BY NAME SELECT NULL AS reading_id))""",
    """pairs AS (
        SELECT a.place AS place_a, b.place AS place_b, count(a.x + b.x) AS pair_count,
            CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
                 THEN corr(a.x, b.x) END AS correlation
        FROM cells a JOIN cells b ON a.reading_id IS NOT DISTINCT FROM b.reading_id AND a.place <= b.place
        GROUP BY ALL)""",
    f"""SELECT names[place_a + 1] AS feature_a, names[place_b + 1] AS feature_b, pair_count, correlation
    FROM pairs, (SELECT {sorted(_NUMERIC_COLUMNS)} AS names)""",
)

TOP_TARGET_CORRELATIONS = query(
    INCLUSIVE_CTES,
    f"""coefficients AS (
        SELECT unnest({get_numeric_feature_columns("over")}) AS feature,
            unnest([{expand_template("corr(@, failure_soon)", get_numeric_feature_columns("over"))}]) AS correlation
        FROM standardised)""",
    """SELECT (row_number() OVER (ORDER BY correlation DESC, feature))::INT AS ranking, *
    FROM coefficients WHERE isfinite(correlation) QUALIFY ranking <= 20""",
)

PREPARATION_DIAGNOSTICS = query(
    CLEANED_READINGS_CTES,
    f"""ranges AS (
        SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
            if(min(x) = max(x), 1, ceil(greatest(log2(count(*)) + 1, least(2 * sqrt(count(*)),
                (max(x) - min(x)) * pow(count(*), 1 / 3) / (2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)))
            ))))::INT AS bins
        FROM {unpivot_sql("unrepeated")} GROUP BY feature)""",
    f"""binned AS (
        SELECT feature, least(bins, floor(bins * (x - low) / (high - low)) + 1) AS item_no, count(*) AS value_count
        FROM {unpivot_sql("unrepeated")} JOIN ranges USING (feature) GROUP BY ALL)""",
    f"""SELECT 'clean' AS stage, feature, item_no::INT AS item_no,
        low + (item_no - 1) * (high - low) / bins AS lower_edge, low + item_no * (high - low) / bins AS upper_edge,
        coalesce(value_count, 0) AS value_count, NULL::DOUBLE AS correlation
    FROM (SELECT *, unnest(range(1, bins + 1)) AS item_no FROM ranges) LEFT JOIN binned USING (feature, item_no)
    UNION ALL SELECT 'augment', feature, ranking, NULL, NULL, NULL, correlation FROM ({TOP_TARGET_CORRELATIONS})""",
)
