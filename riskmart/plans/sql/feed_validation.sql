SELECT seq_no, reasons = '' AS is_valid, reasons
FROM (
    SELECT seq_no, concat_ws(',',
        if(step BETWEEN 1 AND 100000, NULL, 'step'),
        if(tx_type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'), NULL, 'tx_type'),
        if(isfinite(amount) AND amount >= 0, NULL, 'amount'),
        if(isfinite(old_balance_orig) AND old_balance_orig >= 0, NULL, 'old_balance_orig'),
        if(isfinite(new_balance_orig) AND new_balance_orig >= 0, NULL, 'new_balance_orig'),
        if(isfinite(old_balance_dest) AND old_balance_dest >= 0, NULL, 'old_balance_dest'),
        if(isfinite(new_balance_dest) AND new_balance_dest >= 0, NULL, 'new_balance_dest'),
        if(name_orig IS NULL, 'name_orig', NULL),
        if(name_dest IS NULL, 'name_dest', NULL),
        if(is_fraud NOT IN (0, 1), 'is_fraud', NULL)) AS reasons
    FROM tx_feed)
