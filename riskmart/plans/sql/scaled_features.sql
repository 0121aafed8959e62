WITH damped AS (
    SELECT tx_id, place, [amount, orig_balance_delta, dest_balance_delta][place] AS money,
           coalesce(sign(money) * ln(1 + abs(money)), (feature = 'type_' || type_name)::INT) AS value
    FROM mining_rows CROSS JOIN feature_names
), scaled AS (
    SELECT tx_id, place,
           coalesce((value - avg(value) OVER feature) / nullif(stddev_pop(value) OVER feature, 0), 0) AS z
    FROM damped WINDOW feature AS (PARTITION BY place)
)
PIVOT scaled
ON place IN (1 AS z_amount, 2 AS z_orig_delta, 3 AS z_dest_delta, 4 AS z_payment, 5 AS z_transfer,
             6 AS z_cash_out, 7 AS z_debit, 8 AS z_cash_in)
USING max(z) GROUP BY tx_id
