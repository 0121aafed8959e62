SELECT rule_id, row_number() OVER (ORDER BY lift DESC, support DESC, rule_id)::INT AS rank_no,
       support, confidence, lift, count(*) OVER () AS matching_rules, all_rows::BIGINT AS mined_rows
FROM confident_rules
WHERE scope = 'mining' AND all_rows >= 20 AND 5 * lift_top >= 6 * lift_bottom AND antecedents NOT LIKE '%isFraud=%'
QUALIFY rank_no <= 30
