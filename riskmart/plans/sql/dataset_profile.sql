SELECT source.*, stored.*, typed_rows, typed_rows - usable AS invalid_excluded,
       usable - unique_rows AS duplicates_excluded, unique_rows
FROM (SELECT count(*) AS source_rows, count(*) FILTER (is_fraud = 1) AS source_fraud,
             min(step) AS source_first_step, max(step) AS source_last_step FROM tx_feed) source,
     (SELECT count(*) AS warehouse_rows, coalesce(sum(is_fraud_actual), 0)::BIGINT AS confirmed,
             count(*) - count(is_fraud_actual) AS pending_labels,
             min(step_number) AS first_step, max(step_number) AS last_step FROM fact_transactions) stored,
     (SELECT count(*) AS typed_rows FROM typed_facts),
     (SELECT coalesce(sum(copies), 0)::BIGINT AS usable, count(*) AS unique_rows FROM mining_rows)
