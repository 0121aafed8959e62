WITH firsts AS (
    SELECT min(seq_no) AS seq_no, step, tx_type, amount, orig_balance_delta, dest_balance_delta, is_fraud
    FROM valid_feed GROUP BY ALL
), loaded AS (
    SELECT seq_no FROM firsts v ANTI JOIN typed_facts f
      ON step = step_number AND tx_type = type_name AND v.amount = f.amount
     AND v.orig_balance_delta = f.orig_balance_delta AND v.dest_balance_delta = f.dest_balance_delta
     AND is_fraud IS NOT DISTINCT FROM is_fraud_actual
)
SELECT seq_no, CASE WHEN seq_no IN (SELECT seq_no FROM loaded) THEN 'loaded'
    WHEN seq_no IN (SELECT seq_no FROM valid_feed) THEN 'already_present' ELSE 'rejected' END AS outcome
FROM tx_feed
