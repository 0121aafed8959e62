WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, run_id DESC)::INT AS rank_no,
           row_number() OVER (PARTITION BY kind ORDER BY created_at DESC, run_id DESC) = 1 AS is_latest
    FROM mining_runs
)
SELECT run_id, kind, created_at, rank_no, rank_no <= 15 AS in_history, is_latest,
       if(is_latest, report_json, NULL) AS report_json
FROM ranked WHERE in_history OR is_latest
