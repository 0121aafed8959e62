SELECT tx_id, amount, orig_balance_delta, dest_balance_delta,
       (type_name = 'PAYMENT')::DOUBLE AS type_payment, (type_name = 'TRANSFER')::DOUBLE AS type_transfer,
       (type_name = 'CASH_OUT')::DOUBLE AS type_cash_out, (type_name = 'DEBIT')::DOUBLE AS type_debit,
       (type_name = 'CASH_IN')::DOUBLE AS type_cash_in
FROM mining_rows
