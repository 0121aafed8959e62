WITH items AS (
    SELECT 'transaction' AS feed_name, tx_id AS item_id, (row_number() OVER (ORDER BY tx_id) + 199) // 200 AS page_no,
           step_number AS step, type_name, is_fraud_pred, is_fraud_actual,
           200 AS page_size, (SELECT max(tx_id) FROM fact_transactions) AS largest
    FROM typed_facts WHERE tx_id > 0 AND 1 IN (is_fraud_pred, is_fraud_actual)
    UNION ALL
    SELECT 'drift', drift_id, (row_number() OVER (ORDER BY drift_id) + 49) // 50, detected_at_step, NULL, NULL, NULL,
           50, (SELECT max(drift_id) FROM fact_drift_events)
    FROM fact_drift_events WHERE drift_id > 0
)
SELECT * EXCLUDE (page_size, largest),
       if(count(*) OVER page = page_size, max(item_id) OVER page, largest) AS next_cursor
FROM items WINDOW page AS (PARTITION BY feed_name, page_no)
