-- The feed's valid transactions with their balance deltas.
SELECT *, new_balance_orig - old_balance_orig AS orig_balance_delta,
       new_balance_dest - old_balance_dest AS dest_balance_delta
FROM tx_feed
WHERE step BETWEEN 1 AND 100000
  AND tx_type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
  AND isfinite(COLUMNS('amount|balance')) AND COLUMNS('amount|balance') >= 0
  AND name_orig IS NOT NULL AND name_dest IS NOT NULL
  AND coalesce(is_fraud, 0) IN (0, 1)
