SELECT (SELECT coalesce(max(tx_id), 0) FROM fact_transactions) + row_number() OVER (ORDER BY seq_no) AS tx_id,
       step::BIGINT AS time_key, step AS step_number, type_key, o.acc_key AS orig_acc_key,
       d.acc_key AS dest_acc_key, amount, orig_balance_delta, dest_balance_delta, is_fraud AS is_fraud_actual,
       prediction AS is_fraud_pred, fraud_probability, abs(is_fraud - fraud_probability) AS prediction_error,
       model_version
FROM scored_feed JOIN dim_transaction_type ON type_name = tx_type
JOIN feed_accounts o ON o.account_id = name_orig JOIN feed_accounts d ON d.account_id = name_dest
