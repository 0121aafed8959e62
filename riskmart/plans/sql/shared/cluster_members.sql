-- Assigned facts that have all their features.
SELECT * FROM fact_cluster_assignments JOIN typed_facts USING (tx_id)
WHERE cluster_no IS NOT NULL AND amount >= 0
  AND isfinite(amount) AND isfinite(orig_balance_delta) AND isfinite(dest_balance_delta)
