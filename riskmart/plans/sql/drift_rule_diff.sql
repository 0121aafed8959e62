WITH kept AS (
    SELECT * FROM confident_rules WHERE 2 * lift_top >= 3 * lift_bottom AND consequents LIKE '%isFraud=FRAUD%'
), paired AS (
    SELECT drift_id, rule_id, a.support AS pre_support, a.confidence AS pre_confidence, a.lift AS pre_lift,
           b.support AS post_support, b.confidence AS post_confidence, b.lift AS post_lift,
           abs(a.lift_top * b.lift_bottom - b.lift_top * a.lift_bottom) / (a.lift_bottom * b.lift_bottom) AS moved,
           CASE WHEN a.lift IS NULL THEN 'emerged' WHEN b.lift IS NULL THEN 'extinct'
               WHEN moved > 0.5 OR 10 * abs(a.row_count * b.antecedent_rows - b.row_count * a.antecedent_rows)
                   > a.antecedent_rows * b.antecedent_rows THEN 'shifted' END AS status
    FROM (SELECT * FROM kept WHERE scope = 'pre') a
    FULL JOIN (SELECT * FROM kept WHERE scope = 'post') b USING (drift_id, rule_id)
)
SELECT drift_id, rule_id, status,
       row_number() OVER (own ORDER BY coalesce(moved, pre_lift, post_lift) DESC, rule_id)::INT AS rank_no,
       count(*) OVER own AS status_total,
       pre_support, pre_confidence, pre_lift, post_support, post_confidence, post_lift
FROM paired WHERE status IS NOT NULL WINDOW own AS (PARTITION BY drift_id, status) QUALIFY rank_no <= 10
