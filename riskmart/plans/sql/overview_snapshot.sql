WITH members AS (
    SELECT 'type' AS section_name, type_name AS group_label, * FROM typed_facts
    UNION ALL BY NAME SELECT 'week' AS section_name, week_number::VARCHAR AS group_label, *
    FROM fact_transactions JOIN dim_time USING (time_key)
    UNION ALL BY NAME SELECT 'day' AS section_name, day_number::VARCHAR AS group_label, *
    FROM fact_transactions JOIN dim_time USING (time_key)
    UNION ALL BY NAME SELECT 'version' AS section_name, coalesce(model_version, 'Not scored') AS group_label, *
    FROM fact_transactions
)
SELECT section_name, group_label, count(*) AS transactions, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS confirmed,
       coalesce(sum(is_fraud_pred), 0)::BIGINT AS flagged
FROM members GROUP BY ALL
UNION ALL
SELECT 'total', 'all', count(*) AS transactions, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS confirmed,
       coalesce(sum(is_fraud_pred), 0)::BIGINT AS flagged
FROM fact_transactions
