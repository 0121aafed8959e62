WITH coverage AS (SELECT min(step_number) AS first_step, max(step_number) AS last_step FROM fact_transactions),
members AS (
    SELECT *, 'first_month' AS report_name, month_no AS period_no, 1 AS wanted_start, 720 AS range_end
    FROM star, coverage
    UNION ALL SELECT *, 'first_3_months', month_no, 1, 2160 FROM star, coverage
    UNION ALL SELECT *, 'cash_out_first_month', week_number, 1, 720
    FROM star, coverage WHERE type_name = 'CASH_OUT'
    UNION ALL SELECT *, 'transfer_last_7_days', day_number, last_step - 167, last_step
    FROM star, coverage WHERE type_name = 'TRANSFER'
)
SELECT report_name, period_no, greatest(wanted_start, 1) AS range_start, range_end,
       last_step < range_end OR first_step > wanted_start AS is_partial,
       count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM members WHERE step_number BETWEEN greatest(wanted_start, 1) AND range_end GROUP BY ALL
