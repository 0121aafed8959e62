"""Explicit table schemas. No read relies on schema inference."""

WAREHOUSE_TABLES = {
    "fact_transactions": (
        "tx_id bigint, time_key bigint, type_key bigint, orig_acc_key bigint, dest_acc_key bigint, "
        "amount double, orig_balance_delta double, dest_balance_delta double, is_fraud_actual int, "
        "is_fraud_pred int, fraud_probability double, prediction_error double, step_number int, "
        "ingested_at timestamp_ntz, model_version string"
    ),
    "dim_account": (
        "acc_key bigint, account_id string, account_type string, name_prefix string, first_seen_step int, "
        "risk_tier string"
    ),
    "dim_time": (
        "time_key bigint, step int, hour_of_day int, period_of_day string, day_number int, "
        "day_of_week string, week_number int, is_night boolean, is_weekend boolean"
    ),
    "dim_transaction_type": (
        "type_key bigint, type_name string, type_code string, risk_weight float, is_cashout boolean, "
        "description string"
    ),
    "fact_drift_events": (
        "drift_id bigint, detected_at_step int, detected_at_ts timestamp_ntz, pre_window_start int, "
        "pre_window_end int, post_window_start int, post_window_end int, error_rate_before double, "
        "error_rate_after double, is_injected boolean, rules_json string, model_version string"
    ),
    "mining_runs": "run_id string, kind string, created_at timestamp_ntz, report_json string",
    "fact_model_evaluations": "run_id string, tx_id bigint, actual int, predicted int, score double",
    "fact_cluster_assignments": "run_id string, tx_id bigint, cluster_no int",
    "ingestion_runs": (
        "batch_id string, source_name string, created_at timestamp_ntz, total_rows bigint, "
        "valid_rows bigint, rejected_rows bigint"
    ),
}

INPUT_TABLES = {
    "tx_feed": (
        "seq_no bigint, step int, tx_type string, amount double, name_orig string, old_balance_orig double, "
        "new_balance_orig double, name_dest string, old_balance_dest double, new_balance_dest double, "
        "is_fraud int, is_flagged_fraud int"
    ),
    "upload_lines": "line_id bigint, file_name string, line_text string",
    "olap_requests": (
        "request_id bigint, op_name string, granularity string, type_filter string, "
        "type_filters array<string>, fraud_only boolean, is_night boolean, step_range_start int, "
        "step_range_end int, scope_start int, scope_end int"
    ),
}

_ALERT = "alert_id string, kind string, source_id bigint, step int, type_name string"

# Tables written by streaming queries, in addition to facts and drift events.
STREAM_TABLES = {
    "live_metrics": "seq_no bigint, step int, total_processed bigint, judged_rows bigint, accuracy double, f1 double",
    "live_verdicts": (
        "seq_no bigint, tx_id bigint, step_number int, is_fraud_actual int, is_fraud_pred int, "
        "fraud_probability double, model_version string, total_processed bigint, judged_rows bigint, "
        "accuracy double, f1 double, drift_id bigint"
    ),
    "live_ticker": (
        "seq_no bigint, rank_no int, step int, tx_type string, amount double, name_orig string, "
        "name_dest string, prediction int, fraud_probability double, is_fraud int, tx_id bigint"
    ),
    "live_alerts": _ALERT,
    "drift_rules": (
        "drift_id bigint, rule_id string, status string, rank_no int, status_total bigint, "
        "pre_support double, pre_confidence double, pre_lift double, post_support double, "
        "post_confidence double, post_lift double"
    ),
    "drift_rule_summaries": (
        "drift_id bigint, seq_no bigint, detected_at_step int, before_rows bigint, after_rows bigint, "
        "total_emerged bigint, total_extinct bigint, total_shifted bigint, top_emerged string, "
        "top_extinct string"
    ),
    "daily_totals": (
        "day_number int, tx_type string, tx_count bigint, total_amount double, avg_amount double, "
        "fraud_count bigint, labelled_count bigint"
    ),
    "unique_transactions": (
        "seq_no bigint, step int, tx_type string, amount double, orig_balance_delta double, "
        "dest_balance_delta double, is_fraud int, name_orig string, name_dest string"
    ),
    "alerts": _ALERT,
}

# Auxiliary tables maintained by batch jobs, in addition to the nine warehouse tables.
SIDE_TABLES = {
    "fact_summary": (
        "time_key bigint, type_key bigint, step_number int, is_fraud_actual int, tx_id bigint, tx_count bigint, "
        "total_amount double, fraud_count bigint, labelled_count bigint, amount_count bigint"
    ),
    "rejected_lines": "line_id bigint, file_name string, line_text string, reasons string",
}

SCHEMAS = WAREHOUSE_TABLES | INPUT_TABLES | STREAM_TABLES | SIDE_TABLES

# Surrogate key columns by table. New rows get sequential IDs following the current maximum.
ID_COLUMNS = {
    "fact_transactions": "tx_id",
    "dim_account": "acc_key",
    "fact_drift_events": "drift_id",
}

# Lineage column that records the source row of each fact and drift event written by this library.
SOURCE_COLUMN = "seq_no bigint"


def columns_of(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
