SELECT day_number, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count,
       avg(amount) AS avg_amount
FROM star
WHERE type_name = 'TRANSFER' AND is_fraud_actual = 1 AND NOT is_night AND step_number BETWEEN 350 AND 1000
GROUP BY ALL
