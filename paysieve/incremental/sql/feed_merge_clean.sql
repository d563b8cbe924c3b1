SELECT * FROM merged_rows
