SELECT count(*) AS transactions, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS confirmed,
       coalesce(sum(is_fraud_pred), 0)::BIGINT AS flagged,
       count(*) FILTER (is_fraud_actual = 1 AND is_fraud_pred = 1) AS true_positives,
       count(is_fraud_actual) FILTER (is_fraud_pred = 1) AS labelled_flags,
       min(step_number) AS first_step, max(step_number) AS last_step, max(ingested_at) AS last_ingested,
       true_positives / nullif(labelled_flags, 0) AS alert_precision,
       true_positives / nullif(confirmed, 0) AS alert_recall
FROM fact_transactions
