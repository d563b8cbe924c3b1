SELECT *, count(*) AS copies FROM raw_rows GROUP BY ALL HAVING copies > 1
