-- The categories of every fact that has a step.
SELECT tx_id, step_number, coalesce(upper(type_name), 'NONE') AS tx_type,
       CASE WHEN amount IS NULL OR amount < 0 OR amount >= 1000000 THEN 'VERY_HIGH'
            WHEN amount >= 200000 THEN 'HIGH' WHEN amount >= 50000 THEN 'MEDIUM'
            WHEN amount >= 1000 THEN 'LOW' ELSE 'MICRO' END AS amount_bin,
       ['LATE_NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][((step_number - 1) % 24 + 24) % 24 // 6 + 1] AS time_period,
       CASE WHEN isnan(orig_balance_delta) THEN 'UNCHANGED' WHEN orig_balance_delta < 0 THEN 'DECREASE'
            WHEN orig_balance_delta > 0 THEN 'INCREASE' ELSE 'UNCHANGED' END AS drain_type,
       CASE WHEN is_fraud_actual = 1 THEN 'FRAUD' WHEN is_fraud_actual != 1 THEN 'LEGIT' END AS fraud_item
FROM fact_transactions LEFT JOIN dim_transaction_type USING (type_key)
WHERE step_number IS NOT NULL
