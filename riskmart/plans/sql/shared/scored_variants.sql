-- The valid feed, as it is and as shifted, with the active tree's leaf.
WITH variants AS (
    SELECT *, false AS is_shifted FROM valid_feed
    UNION ALL BY NAME SELECT *, true AS is_shifted FROM shifted_feed
), reached AS (
    SELECT seq_no, is_shifted, run_id AS model_version, node_id AS leaf_id, prediction,
           printf('%.4f', score)::DOUBLE AS fraud_probability
    FROM variants, (SELECT * FROM tree_nodes JOIN active_run USING (run_id) WHERE is_leaf)
    WHERE len(list_filter(tests, lambda t: t.goes_left != (
        CASE t.feature WHEN 'amount' THEN amount WHEN 'orig_balance_delta' THEN orig_balance_delta
            WHEN 'dest_balance_delta' THEN dest_balance_delta ELSE (t.feature = 'type_' || tx_type)::INT
        END <= t.threshold))) = 0
)
SELECT * FROM variants LEFT JOIN reached USING (seq_no, is_shifted)
