SELECT line_id, file_name, numbers['step']::INT AS step, texts['type'] AS tx_type, numbers['amount'] AS amount,
       texts['nameOrig'] AS name_orig, texts['nameDest'] AS name_dest,
       numbers['oldbalanceOrg'] AS old_balance_orig, numbers['newbalanceOrig'] AS new_balance_orig,
       numbers['oldbalanceDest'] AS old_balance_dest, numbers['newbalanceDest'] AS new_balance_dest,
       numbers['isFraud']::INT AS is_fraud
FROM upload_fields WHERE reasons IS NULL
