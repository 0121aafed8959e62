SELECT tx_id, step_number, is_fraud_actual, cutoff_step, side, class_weight FROM split_rows
