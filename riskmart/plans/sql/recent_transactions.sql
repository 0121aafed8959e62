WITH listed AS (
    (SELECT 'all' AS list_name, * FROM fact_transactions ORDER BY tx_id DESC LIMIT 20)
    UNION ALL (SELECT 'flagged', * FROM fact_transactions WHERE is_fraud_pred = 1 ORDER BY tx_id DESC LIMIT 20)
)
SELECT list_name, tx_id, if(coalesce(step_number, t.step, 0) = 0, 1, coalesce(step_number, t.step)) AS step,
       coalesce(y.type_name, 'TRANSFER') AS type_name, coalesce(f.amount, 0) AS amount,
       if(orig_acc_key IS NULL OR o.account_id = '', 'C1000', coalesce(o.account_id, 'C' || orig_acc_key)) AS name_orig,
       if(dest_acc_key IS NULL OR d.account_id = '', 'M1000', coalesce(d.account_id, 'M' || dest_acc_key)) AS name_dest,
       if(length(name_orig) >= 4 AND length(name_dest) >= 4, name_orig[:4] || '→' || name_dest[:4], 'C→M') AS flow,
       is_fraud_pred, fraud_probability, is_fraud_actual, ingested_at, model_version
FROM listed f LEFT JOIN dim_time t USING (time_key) LEFT JOIN dim_transaction_type y USING (type_key)
LEFT JOIN dim_account o ON o.acc_key = orig_acc_key LEFT JOIN dim_account d ON d.acc_key = dest_acc_key
