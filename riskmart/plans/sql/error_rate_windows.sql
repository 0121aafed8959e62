SELECT tx_id, model_version, row_number() OVER own AS row_no, (is_fraud_actual != is_fraud_pred)::INT AS is_error,
       coalesce(avg(is_error) OVER (own ROWS BETWEEN 199 PRECEDING AND 50 PRECEDING), 0) AS error_rate_before,
       avg(is_error) OVER (own ROWS 49 PRECEDING) AS error_rate_after
FROM fact_transactions WHERE is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL
WINDOW own AS (PARTITION BY model_version ORDER BY tx_id)
