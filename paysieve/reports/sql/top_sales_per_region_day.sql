SELECT
    location_region,
    timestamp::DATE AS day,
    row_number() OVER (
        PARTITION BY location_region, day ORDER BY amount DESC, timestamp, receiving_address
    )::INTEGER AS position,
    timestamp,
    amount,
    receiving_address
FROM clean_rows
WHERE transaction_type = 'sale'
QUALIFY position <= 3
