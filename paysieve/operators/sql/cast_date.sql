SELECT timestamp, timestamp::DATE AS data FROM raw_rows
