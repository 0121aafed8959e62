WITH latest AS (
    SELECT is_fraud_actual AS label, is_fraud_pred AS flag
    FROM fact_transactions JOIN active_run ON model_version = run_id
    WHERE label IS NOT NULL AND flag IS NOT NULL ORDER BY tx_id DESC LIMIT 500
)
SELECT *
FROM (SELECT count(*) AS total_tx,
             round_even(10000 * count(*) FILTER (is_fraud_actual = 1) / greatest(count(*), 1), 0) / 100 AS fraud_rate
      FROM fact_transactions),
     (SELECT count(*) AS drift_count FROM fact_drift_events),
     (SELECT max(run_id) AS model_version FROM active_run),
     (SELECT if(count(*) > 10, round_even(10000 * count(*) FILTER (label = flag) / count(*), 0), 0) / 10000 AS accuracy,
             if(count(*) > 10, round_even(20000 * count(*) FILTER (label = 1 AND flag = 1)
                 / greatest(count(*) FILTER (label = 1) + count(*) FILTER (flag = 1), 1), 0), 0) / 10000 AS f1
      FROM latest)
