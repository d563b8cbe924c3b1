SELECT row_number() OVER (ORDER BY amount DESC, receiving_address)::INTEGER AS position, *
FROM (
    SELECT receiving_address, timestamp, amount
    FROM clean_rows
    WHERE transaction_type = 'sale'
    QUALIFY row_number() OVER (PARTITION BY receiving_address ORDER BY timestamp DESC, amount DESC) = 1
)
QUALIFY position <= 3
