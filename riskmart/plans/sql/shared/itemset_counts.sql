-- Itemsets of the mining rows (scope 'mining') and of both windows of each drift event ('pre', 'post').
WITH listed AS (
    SELECT tx_id, step_number, list_sort(list_filter(
        ['type=' || tx_type, 'amount_bin=' || amount_bin, 'time_period=' || time_period,
         'drain_type=' || drain_type, 'isFraud=' || fraud_item], lambda item: item IS NOT NULL)) AS items
    FROM baskets
), scoped AS (
    SELECT 0 AS drift_id, 'mining' AS scope, items, count(*) AS n
    FROM listed SEMI JOIN mining_rows USING (tx_id) GROUP BY ALL
    UNION ALL
    SELECT drift_id, if(step_number < detected_at_step, 'pre', 'post'), items, count(*)
    FROM listed JOIN fact_drift_events
      ON step_number BETWEEN least(greatest(0, detected_at_step - 200), detected_at_step) AND detected_at_step + 199
    GROUP BY ALL
), sized AS (SELECT *, sum(n) OVER (PARTITION BY drift_id, scope) AS all_rows FROM scoped)
SELECT drift_id, scope, all_rows, list_filter(items, lambda item, i: mask & (1 << (i - 1)) != 0) AS itemset,
       sum(n) AS row_count
FROM sized, range(1, 32) masks(mask)
WHERE mask < 1 << len(items) AND bit_count(mask) <= 3
GROUP BY ALL
