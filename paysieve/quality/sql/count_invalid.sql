SELECT count(*) AS invalid_count FROM checked_rows WHERE invalid
