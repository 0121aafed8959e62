WITH candidates AS (
    SELECT r.* EXCLUDE (is_night), s.*,
           CASE granularity WHEN 'HOUR' THEN hour_of_day WHEN 'DAY' THEN day_number
               WHEN 'WEEK' THEN week_number ELSE month_no END AS own_period
    FROM request_verdicts r JOIN star s ON r.is_night IS NULL OR r.is_night = s.is_night
    WHERE reason IS NULL AND (fraud_only IS NOT TRUE OR is_fraud_actual = 1)
)
SELECT request_id,
       CASE WHEN op_name != 'DRILLDOWN' THEN own_period WHEN granularity = 'DAY' THEN hour_of_day
           ELSE day_number END AS period_no,
       if(op_name = 'DICE', c.type_name, NULL) AS type_name,
       count(*) AS tx_count, sum(amount) AS total_amount,
       coalesce(sum(is_fraud_actual), 0)::BIGINT AS fraud_count, count(is_fraud_actual) AS labelled_count
FROM candidates c
WHERE CASE op_name
        WHEN 'DICE' THEN list_contains(
            coalesce(type_filters, if(type_filter IS NULL, ['TRANSFER', 'CASH_OUT'], [type_filter])), c.type_name)
        WHEN 'SLICE' THEN c.type_name = coalesce(type_filter, 'CASH_OUT')
        ELSE c.type_name = coalesce(type_filter, c.type_name) END
  AND CASE op_name
        WHEN 'DRILLDOWN' THEN own_period = coalesce(step_range_start, 0)
            AND (scope_start IS NULL OR step_number >= scope_start)
            AND (scope_end IS NULL OR step_number <= scope_end)
        ELSE (step_range_start IS NULL OR step_number >= step_range_start)
            AND (step_range_end IS NULL OR step_number <= step_range_end) END
GROUP BY ALL
