SELECT seq_no, step, tx_type, amount, orig_balance_delta, dest_balance_delta, is_fraud, name_orig, name_dest
FROM valid_feed
QUALIFY seq_no = min(seq_no) OVER (
    PARTITION BY step, tx_type, amount, orig_balance_delta, dest_balance_delta, is_fraud)
