-- The valid feed with the active tree's verdicts.
SELECT * FROM scored_variants WHERE NOT is_shifted
