SELECT tx_id, step_number, type_name, amount, orig_balance_delta, dest_balance_delta, is_fraud_actual,
       model_version
FROM typed_facts ORDER BY tx_id DESC LIMIT 8
