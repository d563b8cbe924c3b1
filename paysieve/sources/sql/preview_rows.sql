SELECT * FROM raw_rows ORDER BY ALL NULLS FIRST LIMIT 20
