-- The row count of each warehouse table.
SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
UNION ALL SELECT 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_transaction_type', count(*) FROM dim_transaction_type
UNION ALL SELECT 'fact_drift_events', count(*) FROM fact_drift_events
UNION ALL SELECT 'mining_runs', count(*) FROM mining_runs
UNION ALL SELECT 'fact_model_evaluations', count(*) FROM fact_model_evaluations
UNION ALL SELECT 'fact_cluster_assignments', count(*) FROM fact_cluster_assignments
UNION ALL SELECT 'ingestion_runs', count(*) FROM ingestion_runs
