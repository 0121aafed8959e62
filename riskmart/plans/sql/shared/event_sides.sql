-- Per drift event and type, the facts of the 100 steps before and after it.
SELECT drift_id, type_name, detected_at_step,
       count(*) FILTER (step_number < detected_at_step) AS before_transactions,
       count(*) FILTER (step_number >= detected_at_step) AS after_transactions,
       coalesce(sum(is_fraud_actual) FILTER (step_number < detected_at_step), 0)::BIGINT AS before_confirmed,
       coalesce(sum(is_fraud_actual) FILTER (step_number >= detected_at_step), 0)::BIGINT AS after_confirmed,
       coalesce(sum(is_fraud_pred) FILTER (step_number < detected_at_step), 0)::BIGINT AS before_flagged,
       coalesce(sum(is_fraud_pred) FILTER (step_number >= detected_at_step), 0)::BIGINT AS after_flagged
FROM fact_drift_events JOIN typed_facts
  ON step_number BETWEEN least(greatest(0, detected_at_step - 100), detected_at_step) AND detected_at_step + 99
GROUP BY ALL
