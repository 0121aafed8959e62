-- The calendar values of every valid step.
SELECT step::INT AS step, ((step - 1) % 24)::INT AS hour_of_day,
       ['Night', 'Morning', 'Afternoon', 'Evening'][hour_of_day // 6 + 1] AS period_of_day,
       ((step - 1) // 24 + 1)::INT AS day_number,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][(day_number - 1) % 7 + 1] AS day_of_week,
       ((step - 1) // 168 + 1)::INT AS week_number, hour_of_day < 6 OR hour_of_day >= 22 AS is_night,
       day_of_week IN ('Sat', 'Sun') AS is_weekend
FROM range(1, 100001) steps(step)
