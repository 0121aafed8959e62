WITH raised(kind, source_id, step, type_name) AS (
    SELECT 'review', tx_id, step_number, type_name FROM typed_facts WHERE is_fraud_pred = 1
    UNION ALL SELECT 'confirmed', tx_id, step_number, type_name FROM typed_facts WHERE is_fraud_actual = 1
    UNION ALL SELECT 'drift', drift_id, detected_at_step, NULL FROM fact_drift_events
)
SELECT kind || '-' || source_id AS alert_id, * FROM raised
