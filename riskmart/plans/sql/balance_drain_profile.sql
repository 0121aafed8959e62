SELECT tx_type, CASE
           WHEN old_balance_orig > 0 AND new_balance_orig = 0 THEN 'FULL_DRAIN'
           WHEN old_balance_orig > 0 AND new_balance_orig <= old_balance_orig * 0.1::DOUBLE THEN 'HEAVY_DRAIN'
           WHEN old_balance_orig > 0 THEN 'PARTIAL'
           WHEN new_balance_orig = 0 THEN 'ZERO_BALANCE' ELSE 'DEPOSIT' END AS drain_type,
       count(*) AS tx_count, sum(amount) AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_count,
       count(is_fraud) AS labelled_count
FROM valid_feed GROUP BY ALL
