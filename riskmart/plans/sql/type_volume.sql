SELECT type_name, count(*) AS transactions, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS confirmed,
       coalesce(sum(is_fraud_pred), 0)::BIGINT AS flagged
FROM typed_facts GROUP BY type_name
