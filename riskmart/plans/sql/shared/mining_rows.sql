-- Usable facts, one per signature.
SELECT min(tx_id) AS tx_id, step_number, type_name, amount, orig_balance_delta, dest_balance_delta,
       is_fraud_actual, count(*) AS copies
FROM typed_facts
WHERE step_number >= 1 AND amount >= 0
  AND isfinite(amount) AND isfinite(orig_balance_delta) AND isfinite(dest_balance_delta)
GROUP BY ALL
