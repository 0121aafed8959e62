SELECT ((a.step - 1) // 168 + 1)::INT AS week_number, count(*) AS fraud_rows,
       count(*) FILTER (b.is_injected) AS injected_rows,
       count(*) FILTER (a.prediction = 1) AS caught_before, count(*) FILTER (b.prediction = 1) AS caught_after,
       count(*) FILTER (a.prediction > b.prediction) AS newly_missed,
       count(*) FILTER (a.prediction < b.prediction) AS newly_caught
FROM scored_feed a JOIN scored_variants b ON b.seq_no = a.seq_no AND b.is_shifted
WHERE a.is_fraud = 1 GROUP BY ALL
