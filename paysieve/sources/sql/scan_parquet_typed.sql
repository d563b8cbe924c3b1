SELECT * REPLACE ($number(amount) AS amount) FROM raw_rows
