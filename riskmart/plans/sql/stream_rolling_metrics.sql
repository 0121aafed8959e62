WITH counted AS (
    SELECT seq_no, step, row_number() OVER (ORDER BY seq_no) AS total_processed,
           count(is_fraud + prediction) OVER (ORDER BY seq_no) AS judged_rows
    FROM scored_feed
), metrics AS (
    SELECT row_number() OVER recent AS judged_rows, avg((is_fraud = prediction)::INT) OVER recent AS accuracy,
           2 * sum(is_fraud * prediction) OVER recent / greatest(sum(is_fraud + prediction) OVER recent, 1) AS f1
    FROM scored_feed WHERE is_fraud + prediction IS NOT NULL
    WINDOW recent AS (ORDER BY seq_no ROWS 499 PRECEDING) QUALIFY judged_rows > 10
)
SELECT * FROM counted LEFT JOIN metrics USING (judged_rows) WHERE total_processed % 5 = 0
