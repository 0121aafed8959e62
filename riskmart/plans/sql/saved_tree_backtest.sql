SELECT run_id, ((step_number - 1) // 168 + 1)::INT AS week_number,
       count(*) FILTER (is_fraud_actual = 0 AND prediction = 0) AS tn,
       count(*) FILTER (is_fraud_actual = 0 AND prediction = 1) AS fp,
       count(*) FILTER (is_fraud_actual = 1 AND prediction = 0) AS fn,
       count(*) FILTER (is_fraud_actual = 1 AND prediction = 1) AS tp,
       tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM node_visits WHERE is_leaf GROUP BY run_id, week_number
