-- Labelled mining rows with their side and class weight.
WITH labelled AS (SELECT * FROM mining_rows WHERE is_fraud_actual IN (0, 1)),
steps AS (SELECT list(DISTINCT step_number ORDER BY step_number) AS numbers FROM labelled),
sided AS (
    SELECT *, if(step_number < cutoff_step, 'train', 'test') AS side
    FROM labelled, (SELECT numbers[3 * len(numbers) // 4 + 1] AS cutoff_step FROM steps WHERE len(numbers) > 1)
)
SELECT *, CASE side WHEN 'train' THEN
    count(*) OVER (PARTITION BY side) / (2 * count(*) OVER (PARTITION BY side, is_fraud_actual))
    END AS class_weight
FROM sided
