WITH origins AS (SELECT * FROM star JOIN dim_account ON acc_key = orig_acc_key)
SELECT slice_name, week_number, slice_value, count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM (SELECT *, 'account_type' AS slice_name, account_type AS slice_value
      FROM origins WHERE account_type = 'CUSTOMER'
      UNION ALL SELECT *, 'risk_tier', risk_tier FROM origins WHERE risk_tier = 'HIGH')
GROUP BY ALL
