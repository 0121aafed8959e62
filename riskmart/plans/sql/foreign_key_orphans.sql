WITH unmatched(tx_id, key_name, key_value) AS (
    SELECT tx_id, 'time_key', time_key FROM fact_transactions ANTI JOIN dim_time USING (time_key)
    UNION ALL
    SELECT tx_id, 'type_key', type_key FROM fact_transactions ANTI JOIN dim_transaction_type USING (type_key)
    UNION ALL
    SELECT tx_id, 'orig_acc_key', orig_acc_key FROM fact_transactions ANTI JOIN dim_account ON acc_key = orig_acc_key
    UNION ALL
    SELECT tx_id, 'dest_acc_key', dest_acc_key FROM fact_transactions ANTI JOIN dim_account ON acc_key = dest_acc_key
)
SELECT *, if(key_value IS NULL, 'null', 'orphan') AS problem FROM unmatched
