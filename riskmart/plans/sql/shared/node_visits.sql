-- Each labelled mining row with every tree node that it reaches.
SELECT n.*, r.step_number, r.is_fraud_actual
FROM mining_rows r JOIN tree_nodes n ON len(list_filter(tests, lambda t: t.goes_left != (
    CASE t.feature WHEN 'amount' THEN amount WHEN 'orig_balance_delta' THEN orig_balance_delta
        WHEN 'dest_balance_delta' THEN dest_balance_delta ELSE (t.feature = 'type_' || type_name)::INT
    END <= t.threshold))) = 0
WHERE is_fraud_actual IN (0, 1)
