SELECT granularity,
       CASE granularity WHEN 'HOUR' THEN hour_of_day WHEN 'DAY' THEN day_number WHEN 'WEEK' THEN week_number
           ELSE month_no END AS period_no,
       count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count,
       avg(amount) AS avg_amount
FROM star, unnest(['HOUR', 'DAY', 'WEEK', 'MONTH']) levels(granularity) GROUP BY ALL
