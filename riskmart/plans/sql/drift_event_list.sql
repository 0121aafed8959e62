WITH parsed AS (
    SELECT *, list_transform(['total_emerged', 'total_extinct', 'total_shifted'],
        lambda name: json_extract(try_cast(rules_json AS JSON), '$.summary.' || name)) AS found
    FROM fact_drift_events
), counted AS (
    SELECT *, list_transform(found, lambda j: if(json_type(j) IN ('BIGINT', 'UBIGINT'), j::BIGINT, NULL)) AS totals
    FROM parsed
)
SELECT drift_id, row_number() OVER (ORDER BY drift_id DESC)::INT AS rank_no, detected_at_step, detected_at_ts,
       model_version, coalesce(error_rate_before, 0) AS error_rate_before,
       coalesce(error_rate_after, 0) AS error_rate_after, coalesce(is_injected, false) AS is_injected,
       totals[1] AS total_emerged, totals[2] AS total_extinct, totals[3] AS total_shifted
FROM counted
