WITH by_value AS (
    SELECT feature,
           coalesce([amount, orig_balance_delta, dest_balance_delta][place],
                    (feature = 'type_' || type_name)::INT) AS value,
           count(*) AS n, fsum(class_weight) AS weight, fsum(class_weight * is_fraud_actual) AS fraud
    FROM split_rows CROSS JOIN feature_names WHERE side = 'train' GROUP BY ALL
), candidates AS (
    SELECT feature, (value + lead(value) OVER lower_side) / 2 AS threshold,
           (sum(n) OVER lower_side)::BIGINT AS left_rows, (sum(n) OVER upper_side)::BIGINT AS right_rows,
           [sum(weight) OVER whole, sum(weight) OVER lower_side, sum(weight) OVER upper_side] AS weights,
           [sum(fraud) OVER whole, sum(fraud) OVER lower_side, sum(fraud) OVER upper_side] AS frauds
    FROM by_value
    WINDOW whole AS (PARTITION BY feature), lower_side AS (PARTITION BY feature ORDER BY value),
           upper_side AS (PARTITION BY feature ORDER BY value ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), judged AS (
    SELECT *, list_transform(list_transform(frauds, lambda f, i: f / weights[i]), lambda p: CASE
        WHEN criterion = 'gini' THEN 2 * p * (1 - p) WHEN p <= 0 OR p >= 1 THEN 0
        ELSE -p * log2(p) - (1 - p) * log2(1 - p) END) AS mix
    FROM candidates, unnest(['gini', 'entropy']) criteria(criterion) WHERE left_rows >= 5 AND right_rows >= 5
)
SELECT criterion, feature, threshold, mix[1] - (mix[2] * weights[2] + mix[3] * weights[3]) / weights[1] AS gain,
       left_rows, right_rows
FROM judged QUALIFY row_number() OVER (PARTITION BY criterion, feature ORDER BY gain DESC, threshold) = 1
