SELECT seq_no,
       (SELECT coalesce(max(tx_id), 0) FROM fact_transactions) + row_number() OVER (ORDER BY seq_no) AS tx_id,
       step AS step_number, tx_type AS type_name, name_orig, name_dest, amount, orig_balance_delta,
       dest_balance_delta, is_fraud AS is_fraud_actual, prediction AS is_fraud_pred, fraud_probability,
       abs(is_fraud - fraud_probability) AS prediction_error, model_version
FROM scored_feed
