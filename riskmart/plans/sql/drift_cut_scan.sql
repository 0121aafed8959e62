WITH steps AS (
    SELECT model_version, type_name, step_number, count(*) AS n,
           sum((is_fraud_actual != is_fraud_pred)::INT) AS errors
    FROM typed_facts WHERE step_number IS NOT NULL AND is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT model_version, type_name, step_number AS cut_step,
           (sum(n) OVER rising - n)::BIGINT AS rows_before, (sum(n) OVER falling)::BIGINT AS rows_after,
           sum(errors) OVER rising - errors AS errors_before, sum(errors) OVER falling AS errors_after
    FROM steps
    WINDOW rising AS (PARTITION BY model_version, type_name ORDER BY step_number),
           falling AS (PARTITION BY model_version, type_name ORDER BY step_number DESC)
), terms AS (
    SELECT *, (errors_before + errors_after) / (rows_before + rows_after) AS p,
           1 / rows_before + 1 / rows_after AS m, ln(2 * ln(rows_before + rows_after) / 0.002) AS d
    FROM cuts WHERE rows_before > 0
)
SELECT model_version, type_name, cut_step, rows_before, rows_after,
       errors_before / rows_before AS error_rate_before, errors_after / rows_after AS error_rate_after,
       abs(error_rate_before - error_rate_after) / (sqrt(2 * m * d * p * (1 - p)) + 2 * m * d / 3) AS strength,
       strength >= 1 AND rows_before + rows_after > 100 AS is_drift
FROM terms QUALIFY row_number() OVER (PARTITION BY model_version, type_name ORDER BY strength DESC, cut_step) = 1
