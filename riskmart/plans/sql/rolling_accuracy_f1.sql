SELECT tx_id, model_version, row_number() OVER recent AS row_no,
       avg((is_fraud_actual = is_fraud_pred)::INT) OVER recent AS accuracy,
       2 * sum((is_fraud_actual = 1 AND is_fraud_pred = 1)::INT) OVER recent
         / greatest(sum((is_fraud_actual = 1)::INT + (is_fraud_pred = 1)::INT) OVER recent, 1) AS f1
FROM fact_transactions WHERE is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL
WINDOW recent AS (PARTITION BY model_version ORDER BY tx_id ROWS 499 PRECEDING)
