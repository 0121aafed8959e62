-- Stored time rows that differ from the calendar, with their right values.
SELECT time_key, c.* FROM dim_time JOIN step_calendar c USING (step) EXCEPT SELECT * FROM dim_time
