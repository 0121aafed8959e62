-- The eight features and their places in a feature list.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT ['amount', 'orig_balance_delta', 'dest_balance_delta', 'type_PAYMENT', 'type_TRANSFER',
              'type_CASH_OUT', 'type_DEBIT', 'type_CASH_IN'] AS names)
