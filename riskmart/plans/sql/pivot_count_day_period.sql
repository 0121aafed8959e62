PIVOT (SELECT * FROM star)
ON period_of_day IN ('Night' AS night, 'Morning' AS morning, 'Afternoon' AS afternoon, 'Evening' AS evening)
USING count(*) GROUP BY day_number
