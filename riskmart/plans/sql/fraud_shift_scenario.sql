SELECT seq_no, step, is_injected, tx_type, amount, old_balance_orig, new_balance_orig, is_fraud FROM shifted_feed
