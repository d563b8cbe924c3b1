SELECT
    *,
    lag(timestamp) OVER (PARTITION BY sending_address, receiving_address, amount ORDER BY timestamp)
        AS previous_at
FROM (SELECT DISTINCT sending_address, receiving_address, amount, timestamp FROM clean_rows)
QUALIFY previous_at >= timestamp - INTERVAL 60 SECONDS
