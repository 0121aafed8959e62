WITH overall AS (
    SELECT drift_id, sum(before_confirmed) / nullif(sum(before_transactions), 0) AS overall_rate_before,
           sum(after_confirmed) / nullif(sum(after_transactions), 0) AS overall_rate_after
    FROM event_sides GROUP BY drift_id
), strongest AS (
    SELECT drift_id, type_name, before_confirmed / before_transactions AS type_rate_before,
           after_confirmed / after_transactions AS type_rate_after
    FROM event_sides
    WHERE before_transactions >= 10 AND after_transactions >= 10 AND (before_confirmed != 0 OR after_confirmed != 0)
    QUALIFY row_number() OVER (PARTITION BY drift_id ORDER BY
        abs(before_confirmed * after_transactions - after_confirmed * before_transactions)
            / (before_transactions * after_transactions) DESC, type_name) = 1
)
SELECT drift_id, overall_rate_before, overall_rate_after,
       CASE WHEN overall_rate_before + overall_rate_after IS NULL THEN 'one_sided'
           WHEN type_name IS NULL THEN 'no_evidence' ELSE 'named' END AS status,
       type_name, type_rate_before, type_rate_after
FROM fact_drift_events LEFT JOIN overall USING (drift_id) LEFT JOIN strongest USING (drift_id)
WHERE detected_at_step IS NOT NULL
