SELECT ['week_type', 'week', 'type', 'all'][grouping(week_number, type_name) + 1] AS level_name,
       week_number, type_name, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star GROUP BY CUBE (week_number, type_name) HAVING count(*) > 0
