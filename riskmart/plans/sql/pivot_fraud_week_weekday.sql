PIVOT (SELECT *, coalesce(is_fraud_actual, 0) AS confirmed FROM star WHERE type_name = 'CASH_OUT')
ON day_of_week IN ('Mon' AS mon, 'Tue' AS tue, 'Wed' AS wed, 'Thu' AS thu, 'Fri' AS fri, 'Sat' AS sat,
                   'Sun' AS sun)
USING sum(confirmed)::BIGINT GROUP BY week_number
