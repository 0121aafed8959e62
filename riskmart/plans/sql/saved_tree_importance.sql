WITH weights AS (
    SELECT is_fraud_actual, 0.5 / count(*) AS weight FROM mining_rows GROUP BY is_fraud_actual
), costs AS (
    SELECT node_id, parent_id,
           2 * fsum(weight * is_fraud_actual) * fsum(weight * (1 - is_fraud_actual)) / fsum(weight) AS cost
    FROM node_visits JOIN active_run USING (run_id) JOIN weights USING (is_fraud_actual) GROUP BY ALL
), splits AS (
    SELECT feature, node_id, (
        SELECT sum(if(c.node_id = n.node_id, cost, -cost)) FROM costs c WHERE n.node_id IN (c.node_id, c.parent_id)
    ) AS saved
    FROM tree_nodes n JOIN active_run USING (run_id) WHERE NOT is_leaf
)
SELECT feature, count(node_id)::INT AS splits, coalesce(sum(saved), 0) AS gain,
       coalesce(sum(saved) / nullif(sum(sum(saved)) OVER (), 0), 0) AS importance
FROM feature_names LEFT JOIN splits USING (feature) GROUP BY feature
