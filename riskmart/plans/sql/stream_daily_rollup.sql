SELECT ((step - 1) // 24 + 1)::INT AS day_number, tx_type, count(*) AS tx_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount, count(*) FILTER (is_fraud = 1) AS fraud_count, count(is_fraud) AS labelled_count
FROM valid_feed GROUP BY ALL
