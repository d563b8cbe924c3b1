SELECT max(timestamp) AS max_timestamp FROM clean_rows
