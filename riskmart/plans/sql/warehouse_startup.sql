WITH changes AS (
    SELECT table_name, row_count AS rows_before,
           CASE table_name
               WHEN 'dim_time' THEN (SELECT 744 - count(*) FROM dim_time WHERE time_key BETWEEN 1 AND 744)
               WHEN 'dim_transaction_type' THEN (
                   SELECT 5 - count(DISTINCT type_name) FROM dim_transaction_type
                   WHERE type_name IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'))
               ELSE 0 END AS rows_inserted,
           if(table_name = 'dim_time', (SELECT count(*) FROM stale_times), 0) AS rows_corrected
    FROM table_sizes
)
SELECT *, rows_before + rows_inserted AS rows_after FROM changes
