SELECT day_number, type_name, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star WHERE type_name IN ('TRANSFER', 'CASH_OUT') AND is_fraud_actual = 1 AND is_night GROUP BY ALL
