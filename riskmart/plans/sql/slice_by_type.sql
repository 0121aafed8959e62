SELECT week_number, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count,
       avg(amount) AS avg_amount
FROM star WHERE type_name = 'CASH_OUT' GROUP BY ALL
