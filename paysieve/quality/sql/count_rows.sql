SELECT count(*) AS total_records FROM raw_rows
