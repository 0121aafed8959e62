SELECT parent_level, day_number, parent_no, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM (SELECT *, 'MONTH' AS parent_level, 1 AS parent_no FROM star WHERE step_number BETWEEN 1 AND 720
      UNION ALL SELECT *, 'WEEK', 3 FROM star WHERE week_number = 3)
GROUP BY ALL
