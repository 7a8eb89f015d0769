"""DuckDB SQL equivalents of the scoring queries."""

from millwright.queries.evaluation_sql import (
    BINARY_COUNTS,
    CLASSIFICATION_METRICS,
    auc_metrics_sql,
    weighted_metrics_sql,
)
from millwright.queries.inputs_sql import (
    PREDICTION_LOG_CTES,
    FEATURE_MATRIX_CTE,
    SAMPLE_FEATURES,
    parse_decimal_sql,
    expand_template,
    finite_or_null_sql,
    query,
)

_REQUEST_NUMERIC_COLUMNS = (
    "under_load",
    "vibration",
    "temperature",
    "amperage",
    "shaft_speed",
    "run_hours",
)
_FEATURE_CASE_TEMPLATE = "WHEN '@' THEN " + finite_or_null_sql("@::DOUBLE")

_REQUEST_FEATURE_EXPR = f"""coalesce(CASE feature {expand_template(_FEATURE_CASE_TEMPLATE, _REQUEST_NUMERIC_COLUMNS, " ")}
    WHEN 'pressure' THEN {parse_decimal_sql("pressure")} END, 0)"""
_SAMPLE_FEATURE_EXPR = f"coalesce(CASE feature {expand_template(_FEATURE_CASE_TEMPLATE, SAMPLE_FEATURES, ' ')} END, 0)"

_REQUESTS_CTE = "requests AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM scoring_requests)"
_PREDICTION_EXPR = "(failure_probability >= 0.5)::INT AS predicted_failure"


def _latest_model_cte(family: str) -> str:
    return f"""model AS (
        SELECT * FROM model_registry WHERE model_name = '{family}'
        ORDER BY saved_at DESC NULLS LAST, model_id DESC LIMIT 1)"""


_COEFFICIENTS_CTE = """terms AS (
    SELECT generate_subscripts(weights, 1)::INT AS feature_no, unnest(weights, recursive := true) FROM model)"""

_MARGINS_CTES = f"""{_REQUESTS_CTE}, {_COEFFICIENTS_CTE}, margins AS (
    SELECT request_id, request_time, equipment_id, model_id,
        coalesce({finite_or_null_sql("intercept")}, 0)
            + coalesce(sum({finite_or_null_sql("weight")} * {_REQUEST_FEATURE_EXPR} ORDER BY feature_no), 0) AS margin
    FROM requests, model LEFT JOIN terms ON true
    GROUP BY row_no, request_id, request_time, equipment_id, model_id, intercept)"""


def _tree_scoring_ctes(table: str, feature_expr: str) -> str:
    """Build CTEs that evaluate the model's trees. The last, ``boosted``, has the probability per ``row_no``."""
    return f"""nodes AS (SELECT * FROM model_tree_nodes SEMI JOIN model USING (model_id)),
    leaves AS (
        WITH RECURSIVE walk AS (
            SELECT row_no, tree_no, node_no FROM {table}, nodes WHERE node_no = 1
            UNION ALL
            SELECT row_no, tree_no, 2 * node_no + CASE WHEN {feature_expr} < {finite_or_null_sql("split_value")} THEN 0 ELSE 1 END
            FROM walk JOIN nodes USING (tree_no, node_no) JOIN {table} USING (row_no) WHERE feature IS NOT NULL)
        SELECT row_no, sum({finite_or_null_sql("leaf_value")} ORDER BY tree_no) AS yield
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE feature IS NULL GROUP BY row_no),
    boosted AS (
        SELECT r.*, model_id,
            1 / (1 + exp(-coalesce({finite_or_null_sql("intercept")}, 0) - coalesce(yield, 0))) AS failure_probability, {_PREDICTION_EXPR}
        FROM model, {table} r LEFT JOIN leaves USING (row_no))"""


def _risk_levels_sql(table: str, probability_col: str) -> str:
    """Build a subquery that adds ``risk_level`` by binning probabilities into per-model quintiles."""
    lower, upper = (
        f"sorted[least((len(sorted) - 1) * k // 5 + {offset}, len(sorted))]"
        for offset in (1, 2)
    )
    return f"""(
        SELECT t.*, (1 + len([edge FOR edge IN edges[2:-2] IF edge < {probability_col}]))::INT AS risk_level
        FROM {table} t JOIN (
            SELECT model_id, CASE WHEN len(found) > 2 THEN found ELSE [k / 5 FOR k IN range(6)] END AS edges
            FROM (SELECT model_id, list_sort(list_distinct(
                      [{lower} + ({upper} - {lower}) * ((len(sorted) - 1) * k % 5) / 5 FOR k IN range(6)])) AS found
                  FROM (SELECT model_id, list_sort(list({probability_col})) AS sorted FROM {table} GROUP BY model_id))
        ) USING (model_id))"""


RISK_CTES = f"""{_latest_model_cte("logistic_regression")}, {_MARGINS_CTES},
chances AS MATERIALIZED (
    SELECT * EXCLUDE (margin), 1 / (1 + exp(-margin)) AS failure_probability, {_PREDICTION_EXPR} FROM margins),
risks AS {_risk_levels_sql("chances", "failure_probability")}"""

_CANDIDATES_TEMPLATE = "UNION ALL SELECT *, '@', evaluation.@, NULL FROM model_registry WHERE isfinite(evaluation.@)"

CHOOSE_SAVED_MODEL = query(
    f"""entrants AS (
        SELECT *, 'latest' AS criterion, NULL::DOUBLE AS score, saved_at AS recency FROM model_registry
        {expand_template(_CANDIDATES_TEMPLATE, ["auc", "pr_auc", "f1", "recall", "accuracy"], " ")})""",
    """SELECT model_name, criterion, model_id, model_version, saved_at, score
    FROM (SELECT * FROM entrants UNION ALL SELECT * REPLACE (NULL AS model_name) FROM entrants)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, criterion ORDER BY score DESC, recency DESC NULLS LAST, model_id DESC) = 1""",
)

ALIGN_FEATURES = query(
    _latest_model_cte("logistic_regression"),
    _COEFFICIENTS_CTE,
    f"""SELECT request_id, feature_no, feature,
        NOT coalesce(feature IN {(*_REQUEST_NUMERIC_COLUMNS, "pressure")}, false) AS absent, {_REQUEST_FEATURE_EXPR} AS feature_value
    FROM scoring_requests, terms""",
)

PREDICT_RISK = query(RISK_CTES, "SELECT * EXCLUDE (request_time) FROM risks")

PREDICT_FROM_MARGINS = query(
    """model AS (
        SELECT * FROM model_registry WHERE model_name = 'svm' AND isfinite(evaluation.auc)
        ORDER BY evaluation.auc DESC, model_id DESC LIMIT 1)""",
    _MARGINS_CTES,
    f"""SELECT * EXCLUDE (request_time),
        (margin - min(margin) OVER ()) / (max(margin) OVER () - min(margin) OVER () + 1e-9) AS failure_probability,
        {_PREDICTION_EXPR}
    FROM margins""",
)

PREDICT_FROM_TREES = query(
    _latest_model_cte("boosted_trees"),
    _REQUESTS_CTE,
    _tree_scoring_ctes("requests", _REQUEST_FEATURE_EXPR),
    "SELECT request_id, equipment_id, model_id, failure_probability, predicted_failure FROM boosted",
)

EVALUATE_SAVED_MODEL = query(
    _latest_model_cte("boosted_trees"),
    FEATURE_MATRIX_CTE,
    "holdout AS MATERIALIZED (SELECT *, sample_id AS row_no FROM matrix WHERE split = 'test')",
    _tree_scoring_ctes("holdout", _SAMPLE_FEATURE_EXPR),
    """judged AS (
        SELECT model_id, label AS y_true, predicted_failure AS y_pred, failure_probability AS y_prob FROM boosted)""",
    f"""SELECT model_id, sample_size, tn, fp, fn, tp, accuracy, {expand_template("weighted_@", CLASSIFICATION_METRICS)}, auc, avg_precision
    FROM (SELECT model_id, {BINARY_COUNTS} FROM judged GROUP BY model_id)
        JOIN {weighted_metrics_sql("judged", "model_id")} USING (model_id)
        LEFT JOIN {auc_metrics_sql("judged", "model_id")} USING (model_id)""",
)

RISK_LEVELS_BY_MODEL = query(
    PREDICTION_LOG_CTES,
    """clipped AS (
        SELECT prediction_id, model_id, least(1, greatest(0, y_prob)) AS probability
        FROM predictions WHERE isfinite(y_prob))""",
    f"SELECT * FROM {_risk_levels_sql('clipped', 'probability')}",
)
