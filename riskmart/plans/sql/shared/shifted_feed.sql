-- The valid feed after fraud from step 350 on has moved to smaller transfers.
SELECT * REPLACE (
    if(is_injected, 'TRANSFER', tx_type) AS tx_type,
    if(is_injected, smaller, amount) AS amount,
    if(is_injected, balance, new_balance_orig) AS new_balance_orig,
    if(is_injected, balance - old_balance_orig, orig_balance_delta) AS orig_balance_delta)
FROM (
    SELECT *, coalesce(is_fraud = 1 AND step >= 350, false) AS is_injected,
           round_even(amount * 0.4::DOUBLE, 2) AS smaller,
           round_even(greatest(old_balance_orig - smaller, 0), 2) AS balance
    FROM valid_feed)
