-- Every node of every saved tree, with the tests that a row passes on its way there.
WITH RECURSIVE walk(run_id, node, parent_id, node_depth, tests) AS (
    SELECT run_id, try_cast(report_json AS JSON) -> 'tree', NULL::INT, 0,
           []::STRUCT(feature VARCHAR, threshold DOUBLE, goes_left BOOLEAN)[]
    FROM mining_runs WHERE kind = 'classification'
    UNION ALL
    SELECT run_id, node -> side, (node ->> 'id')::INT, node_depth + 1,
           list_append(tests, {feature: (node ->> 'feature'), threshold: (node ->> 'threshold')::DOUBLE,
                               goes_left: side = 'left'})
    FROM walk, (VALUES ('left'), ('right')) sides(side)
    WHERE (node ->> 'leaf') = 'false'
)
SELECT run_id, (node ->> 'id')::INT AS node_id, parent_id, node_depth, (node ->> 'leaf')::BOOLEAN AS is_leaf,
       (node ->> 'feature') AS feature, (node ->> 'threshold')::DOUBLE AS threshold,
       (node ->> 'prediction')::INT AS prediction, (node ->> 'score')::DOUBLE AS score, tests
FROM walk WHERE node IS NOT NULL
