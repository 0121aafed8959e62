-- The newest classification run.
SELECT run_id FROM mining_runs WHERE kind = 'classification' ORDER BY created_at DESC, run_id DESC LIMIT 1
