SELECT CASE grouping(month_no, day_number) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END AS level_name,
       month_no, day_number, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM star GROUP BY ROLLUP (month_no, day_number) HAVING count(*) > 0
