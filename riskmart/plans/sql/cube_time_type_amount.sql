SELECT time_level, ((f.step_number - 1) // hours + 1)::INT AS period_no, type_name, amount_bin,
       count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM typed_facts f JOIN baskets USING (tx_id),
     (VALUES ('WEEK', 168), ('FORTNIGHT', 336), ('MONTH', 720)) levels(time_level, hours)
WHERE f.step_number >= 1 GROUP BY ALL
