WITH points AS (
    SELECT run_id, row_number() OVER falling AS point_no, score AS threshold,
           (sum(count(*)) OVER falling)::BIGINT AS flagged, (sum(sum(actual)) OVER falling)::BIGINT AS tp,
           tp / flagged AS precision_score, tp / sum(sum(actual)) OVER (PARTITION BY run_id) AS recall
    FROM fact_model_evaluations WHERE actual IN (0, 1) AND isfinite(score) GROUP BY run_id, score
    WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY sum(sum(actual)) OVER (PARTITION BY run_id) > 0
), rises AS (
    SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY run_id ORDER BY point_no) AS rise FROM points
)
SELECT * EXCLUDE (rise), sum(precision_score * rise) OVER (PARTITION BY run_id) AS average_precision FROM rises
