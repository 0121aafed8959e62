SELECT time_key, step, 'corrected' AS change_kind, * EXCLUDE (time_key, step) FROM stale_times
UNION ALL
SELECT step, step, 'inserted', * EXCLUDE (step) FROM step_calendar
WHERE step <= (SELECT greatest(max(step), 744) FROM valid_feed) AND step NOT IN (SELECT time_key FROM dim_time)
