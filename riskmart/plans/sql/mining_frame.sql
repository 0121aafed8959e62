SELECT * FROM mining_rows
