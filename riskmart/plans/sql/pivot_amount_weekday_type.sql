PIVOT (SELECT * FROM star)
ON type_name IN ('PAYMENT' AS payment, 'TRANSFER' AS transfer, 'CASH_OUT' AS cash_out, 'DEBIT' AS debit,
                 'CASH_IN' AS cash_in)
USING sum(amount) GROUP BY day_of_week
