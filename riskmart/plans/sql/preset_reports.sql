WITH members AS (
    SELECT *, 'weekly' AS report_name, week_number AS period_no FROM star
    UNION ALL SELECT *, 'cashout', day_number FROM star WHERE type_name = 'CASH_OUT'
    UNION ALL SELECT *, 'transfer', week_number FROM star WHERE type_name = 'TRANSFER'
    UNION ALL SELECT *, 'night', day_number FROM star WHERE is_night
)
SELECT report_name, grouping(period_no) = 1 AS is_total, period_no,
       count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count,
       fraud_count / tx_count AS fraud_rate, fraud_count / nullif(labelled_count, 0) AS labelled_fraud_rate
FROM members GROUP BY report_name, ROLLUP (period_no)
