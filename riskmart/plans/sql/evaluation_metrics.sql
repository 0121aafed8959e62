SELECT run_id,
       count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
       count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       count(*) AS test_rows, (tp + tn) / test_rows AS accuracy,
       tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tn + fp) / test_rows AS baseline_accuracy,
       concat_ws(',', if(tp + fn < 10, 'few_frauds', NULL), if(tp + fn = 0, 'no_frauds', NULL),
                 if(fn > 0 AND tp = 0, 'missed_all', NULL), if(tp + fp = 0, 'nothing_flagged', NULL)) AS warnings
FROM fact_model_evaluations WHERE actual IN (0, 1) AND predicted IN (0, 1) GROUP BY run_id
