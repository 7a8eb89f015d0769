"""Column names and table schemas shared across the library."""

READING_ID = "reading_id"
READING_TIME = "reading_time"
MACHINE_ID = "equipment_id"
MACHINE_TYPE = "equipment_type"
SENSORS = ("temperature", "vibration", "pressure", "amperage")

# Order each machine's readings by timestamp, breaking ties by arrival order.
SERIES_ORDER = (READING_TIME, READING_ID)
READING_KEYS = (READING_ID, MACHINE_ID, READING_TIME)

LOG_NO = "log_no"
FAILURE_TIME = "failure_timestamp"
FAILURE_TYPE = "failure_type"
REPAIR_COLUMNS = ("repair_duration", "repair_cost")

LABEL = "label"
SPLIT = "split"
PROBABILITY = "failure_probability"
PREDICTION = "predicted_failure"

TABLE_SCHEMAS = {
    "sensor_readings": """
        reading_id bigint, reading_time timestamp_ntz, equipment_id string, equipment_type string,
        temperature double, vibration double, pressure double, amperage double""",
    "failure_logs": """
        log_no bigint, failure_id string, equipment_id string, failure_timestamp timestamp_ntz,
        failure_type string, component_affected string, repair_duration double, repair_cost double""",
    "sensor_file_lines": "file_name string, line_no bigint, line_text string",
    "training_samples": """
        sample_id bigint, sample_time timestamp_ntz, equipment_id string, equipment_type string,
        temperature double, vibration double, pressure double, amperage double, shaft_speed double,
        oil_level double, run_hours bigint, under_load boolean, failure_soon int, failure_within_24h int""",
    "scoring_requests": """
        request_id bigint, request_time timestamp_ntz, equipment_id string, equipment_type string,
        under_load boolean, vibration double, temperature double, pressure string, amperage double,
        shaft_speed double, run_hours bigint, operator_note string""",
    "prediction_log": """
        prediction_id bigint, model_id bigint, dataset_name string, equipment_id string,
        predicted_at timestamp_ntz, y_true int, y_pred int, y_prob double""",
    "forecast_log": """
        forecast_id bigint, model_id bigint, dataset_name string, equipment_id string,
        predicted_at timestamp_ntz, y_true double, y_pred double""",
    "model_registry": """
        model_id bigint, model_name string, model_version string, saved_at timestamp_ntz, settings string,
        cv_score double,
        evaluation struct<auc: double, pr_auc: double, f1: double, recall: double, accuracy: double>,
        intercept double, weights array<struct<feature: string, weight: double>>""",
    "model_tree_nodes": """
        model_id bigint, tree_no bigint, node_no bigint, feature string, split_value double,
        leaf_value double""",
    "metric_baselines": "model_id bigint, metric string, baseline double",
    "performance_history": """
        record_id bigint, model_id bigint, dataset_name string, recorded_at timestamp_ntz, sample_size bigint,
        metrics struct<accuracy: double, weighted_precision: double, weighted_recall: double,
                       weighted_f1: double, auc_roc: double>,
        custom_metrics array<struct<metric: string, amount: double>>""",
}
