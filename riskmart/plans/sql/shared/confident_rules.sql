-- Rules with 1% support and 50% confidence in each scope of itemset_counts.
WITH frequent AS (SELECT * FROM itemset_counts WHERE 100 * row_count >= all_rows),
divided AS (
    SELECT *, list_filter(itemset, lambda item, i: mask & (1 << (i - 1)) != 0) AS left_items,
           list_filter(itemset, lambda item, i: mask & (1 << (i - 1)) = 0) AS right_items
    FROM frequent, range(1, 7) masks(mask) WHERE mask < (1 << len(itemset)) - 1
)
SELECT w.drift_id, w.scope, w.all_rows, w.row_count, a.row_count AS antecedent_rows,
       array_to_string(left_items, ',') AS antecedents, array_to_string(right_items, ',') AS consequents,
       concat(array_to_string(left_items, ','), ' -> ', array_to_string(right_items, ',')) AS rule_id,
       w.row_count / w.all_rows AS support, w.row_count / a.row_count AS confidence,
       w.row_count * w.all_rows AS lift_top, a.row_count * c.row_count AS lift_bottom,
       lift_top / lift_bottom AS lift
FROM divided w
JOIN frequent a ON a.drift_id = w.drift_id AND a.scope = w.scope AND a.itemset = left_items
JOIN frequent c ON c.drift_id = w.drift_id AND c.scope = w.scope AND c.itemset = right_items
WHERE 2 * w.row_count >= a.row_count
