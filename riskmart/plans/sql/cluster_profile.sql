WITH dominant AS (
    SELECT run_id, cluster_no, type_name AS dominant_type FROM cluster_members GROUP BY run_id, cluster_no, type_name
    QUALIFY row_number() OVER (PARTITION BY run_id, cluster_no ORDER BY count(*) DESC, type_name) = 1
)
SELECT run_id, cluster_no, count(*) AS member_rows, median(amount) AS median_amount, dominant_type,
       count(*) FILTER (type_name = 'PAYMENT') AS payment_rows,
       count(*) FILTER (type_name = 'TRANSFER') AS transfer_rows,
       count(*) FILTER (type_name = 'CASH_OUT') AS cash_out_rows,
       count(*) FILTER (type_name = 'DEBIT') AS debit_rows,
       count(*) FILTER (type_name = 'CASH_IN') AS cash_in_rows,
       count(*) FILTER (is_fraud_actual IN (0, 1)) AS labelled_rows,
       count(*) FILTER (is_fraud_actual = 1) AS confirmed, avg(orig_balance_delta) AS mean_origin_change
FROM cluster_members JOIN dominant USING (run_id, cluster_no) GROUP BY ALL
