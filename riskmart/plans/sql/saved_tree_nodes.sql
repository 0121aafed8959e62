SELECT run_id, node_id, parent_id, node_depth, is_leaf, feature, threshold, prediction,
       coalesce(samples, 0) AS samples, coalesce(fraud_rows, 0) AS fraud_rows
FROM tree_nodes LEFT JOIN (
    SELECT run_id, node_id, count(*) AS samples, sum(is_fraud_actual)::BIGINT AS fraud_rows
    FROM node_visits GROUP BY ALL) USING (run_id, node_id)
