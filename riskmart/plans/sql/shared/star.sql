-- Facts whose time and type are known, with the calendar as stored.
SELECT *, (floor((step_number - 1.0) / 720) + 1)::INT AS month_no
FROM typed_facts JOIN dim_time USING (time_key)
