"""DuckDB SQL equivalents of the evaluation queries."""

from millwright.queries.inputs_sql import PREDICTION_LOG_CTES, expand_template, query

CLASSIFICATION_METRICS = ("precision", "recall", "f1")


def per_class_metrics_sql(table: str, keys: str) -> str:
    """Build a subquery for support, precision, recall and F1 per group and class."""
    return f"""(
        SELECT {keys}, class, count(*) FILTER (y_true = class) AS support,
            count(*) FILTER (y_true = y_pred) AS correct,
            coalesce(correct / nullif(count(*) FILTER (y_pred = class), 0), 0) AS class_precision,
            coalesce(correct / nullif(support, 0), 0) AS class_recall,
            coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
        FROM (SELECT *, unnest(list_distinct([y_true, y_pred])) AS class FROM {table} WHERE y_true + y_pred IS NOT NULL)
        GROUP BY {keys}, class)"""


def weighted_metrics_sql(table: str, keys: str) -> str:
    """Build a subquery for sample size, accuracy and support-weighted metrics per group."""
    return f"""(
        SELECT {keys}, sum(support)::BIGINT AS sample_size, sum(correct) / sum(support) AS accuracy,
            {expand_template("sum(class_@ * support) / sum(support) AS weighted_@", CLASSIFICATION_METRICS)},
            bool_and(class IN (0, 1) OR support = 0) AS is_binary
        FROM {per_class_metrics_sql(table, keys)} GROUP BY {keys})"""


def steps(table: str, keys: str) -> str:
    """Build a subquery for class counts per group and distinct score, with cumulative counts at or above that score."""
    return f"""(
        SELECT *, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp, row_number() OVER down AS step_no,
            sum(pos) OVER g AS p, sum(neg) OVER g AS n,
            coalesce(pos = lead(pos) OVER down AND neg = lead(neg) OVER down, false) AS like_next
        FROM (SELECT {keys}, y_prob AS threshold, sum(y_true) AS pos, sum(1 - y_true) AS neg
              FROM {table} WHERE y_true IN (0, 1) AND isfinite(y_prob) GROUP BY ALL)
        WINDOW g AS (PARTITION BY {keys}), down AS (PARTITION BY {keys} ORDER BY threshold DESC))"""


def auc_metrics_sql(table: str, keys: str) -> str:
    """Build a subquery for ROC AUC and average precision per group, skipping groups without both classes."""
    return f"""(
        SELECT {keys}, sum(pos * (n - fp + neg / 2)) / (p * n) AS auc, sum(pos * tp / (tp + fp)) / p AS avg_precision
        FROM {steps(table, keys)} WHERE p > 0 AND n > 0 GROUP BY {keys}, p, n)"""


def regression_metrics_sql(table: str, keys: str) -> str:
    """Build a subquery for regression metrics per group."""
    return f"""(
        SELECT {keys}, count(*) AS sample_size, avg(pow(y_true - y_pred, 2)) AS mse, sqrt(mse) AS rmse,
            avg(abs(y_true - y_pred)) AS mae,
            CASE WHEN min(y_true) < max(y_true) THEN 1 - mse / var_pop(y_true)
                 WHEN count(*) > 1 THEN (mse = 0)::INT END AS r2
        FROM {table} WHERE isfinite(y_true) AND isfinite(y_pred) GROUP BY {keys})"""


BINARY_COUNTS = """
    count(*) FILTER (y_true > 0 AND y_pred > 0) AS tp, count(*) FILTER (y_true <= 0 AND y_pred > 0) AS fp,
    count(*) FILTER (y_true > 0 AND y_pred <= 0) AS fn, count(*) FILTER (y_true <= 0 AND y_pred <= 0) AS tn"""

POSITIVE_CLASS_METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS positive_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS positive_recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS positive_f1"""

CONFUSION_COUNTS = query(
    PREDICTION_LOG_CTES,
    "known AS (SELECT * FROM predictions WHERE y_true + y_pred IS NOT NULL)",
    "classes AS (SELECT DISTINCT model_id, unnest([y_true, y_pred]) AS class FROM known)",
    """SELECT a.model_id, a.class AS actual_class, p.class AS predicted_class, count(prediction_id) AS row_count
    FROM classes a JOIN classes p USING (model_id)
        LEFT JOIN known k ON k.model_id = a.model_id AND y_true = a.class AND y_pred = p.class
    GROUP BY ALL""",
)

CLASS_REPORT = query(
    PREDICTION_LOG_CTES,
    f"scores AS {per_class_metrics_sql('predictions', 'model_id')}",
    f"""SELECT model_id, class::VARCHAR AS class_name, {expand_template("class_@", CLASSIFICATION_METRICS)}, support FROM scores
    UNION ALL SELECT model_id, 'macro avg', {expand_template("avg(class_@)", CLASSIFICATION_METRICS)}, sum(support)::BIGINT
    FROM scores GROUP BY model_id
    UNION ALL SELECT model_id, 'weighted avg', {expand_template("sum(class_@ * support) / sum(support)", CLASSIFICATION_METRICS)},
        sum(support)::BIGINT
    FROM scores GROUP BY model_id""",
)

ROC_POINTS = query(
    PREDICTION_LOG_CTES,
    f"""kept AS (
        SELECT * FROM {steps("predictions", "model_id")} WHERE p > 0 AND n > 0 AND (step_no = 1 OR NOT like_next))""",
    """SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY step_no) AS point_no, threshold,
        fp / n AS fpr, tp / p AS tpr
    FROM kept UNION ALL SELECT DISTINCT model_id, 0, 0, 0, 0 FROM kept""",
)

PRECISION_RECALL_POINTS = query(
    PREDICTION_LOG_CTES,
    f"""SELECT model_id, step_no AS point_no, threshold, (tp + fp)::BIGINT AS flagged,
        tp / (tp + fp) AS positive_precision, tp / p AS positive_recall
    FROM {steps("predictions", "model_id")} WHERE p > 0""",
)

MODEL_LEADERBOARD = query(
    PREDICTION_LOG_CTES,
    "judged AS (SELECT * FROM predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1) AND isfinite(y_prob))",
    f"counts AS (SELECT model_id, count(*) AS sample_size, {BINARY_COUNTS} FROM judged GROUP BY model_id)",
    f"""SELECT model_id, model_name, sample_size, (tp + tn) / sample_size AS accuracy, {POSITIVE_CLASS_METRICS},
        auc, avg_precision AS pr_auc,
        (row_number() OVER (ORDER BY avg_precision DESC NULLS LAST, model_id DESC))::INT AS ranking
    FROM counts LEFT JOIN {auc_metrics_sql("judged", "model_id")} USING (model_id) LEFT JOIN model_registry USING (model_id)""",
)

REGRESSION_METRICS = query(
    PREDICTION_LOG_CTES,
    f"SELECT * FROM {regression_metrics_sql('forecasts', 'model_id, dataset_name')}",
)
