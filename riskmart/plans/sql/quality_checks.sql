WITH findings(check_name, bad_count) AS (
    SELECT 'null_required', count(*) FROM fact_transactions
    WHERE time_key IS NULL OR type_key IS NULL OR amount IS NULL
    UNION ALL SELECT 'orphan_time_key', count(*) FROM fact_transactions ANTI JOIN dim_time USING (time_key)
    UNION ALL SELECT 'negative_amount', count(*) FROM fact_transactions WHERE amount < 0
    UNION ALL SELECT 'duplicate_tx_id', count(*)
    FROM (SELECT tx_id FROM fact_transactions GROUP BY tx_id HAVING count(*) > 1)
    UNION ALL SELECT 'balance_anomaly', count(*) FROM fact_transactions WHERE orig_balance_delta > amount
)
SELECT *, CASE WHEN bad_count = 0 THEN 'PASS' WHEN check_name = 'balance_anomaly' THEN 'WARNING'
    ELSE 'FAIL' END AS status
FROM findings
