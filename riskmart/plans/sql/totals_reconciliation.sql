WITH members(view_name, tx_id, amount, label) AS (
    SELECT 'facts', tx_id, amount, is_fraud_actual FROM fact_transactions
    UNION ALL SELECT 'typed', tx_id, amount, is_fraud_actual FROM typed_facts
    UNION ALL SELECT 'timed', tx_id, amount, is_fraud_actual FROM fact_transactions JOIN dim_time USING (time_key)
    UNION ALL SELECT 'star', tx_id, amount, is_fraud_actual FROM star
    UNION ALL SELECT 'star_with_origin', tx_id, amount, is_fraud_actual
    FROM star JOIN dim_account ON acc_key = orig_acc_key
), totals AS (
    SELECT view_name, count(tx_id) AS tx_count, coalesce(sum(amount), 0) AS total_amount,
           coalesce(sum(label), 0)::BIGINT AS fraud_count,
           (SELECT count(*) FROM fact_transactions) - count(tx_id) AS lost_rows
    FROM unnest(['facts', 'typed', 'timed', 'star', 'star_with_origin']) views(view_name)
    LEFT JOIN members USING (view_name) GROUP BY view_name
)
SELECT *, lost_rows = 0 AS reconciles FROM totals
