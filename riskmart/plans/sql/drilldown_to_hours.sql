SELECT hour_of_day, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star WHERE day_number = 15 AND step_number BETWEEN 343 AND 720 GROUP BY ALL
