SELECT * EXCLUDE (step_number) FROM baskets
