WITH live AS (
    SELECT coalesce(model_version, 'Not scored') AS model_version, count(*) AS transactions,
           count(*) FILTER (is_fraud_pred = 1) AS flagged,
           count(is_fraud_actual) FILTER (is_fraud_pred = 1) AS labelled_flags,
           count(*) FILTER (is_fraud_actual = 1) AS confirmed,
           count(*) FILTER (is_fraud_actual = 1 AND is_fraud_pred = 1) AS true_positives
    FROM fact_transactions GROUP BY ALL
), tested AS (
    SELECT run_id, avg((actual = 1)::INT) FILTER (predicted = 1) AS test_precision,
           avg((predicted IS NOT DISTINCT FROM 1)::INT) FILTER (actual = 1) AS test_recall
    FROM fact_model_evaluations GROUP BY run_id
)
SELECT live.*, true_positives / nullif(labelled_flags, 0) AS live_precision,
       true_positives / nullif(confirmed, 0) AS live_recall, test_precision, test_recall
FROM live LEFT JOIN tested ON run_id = model_version
