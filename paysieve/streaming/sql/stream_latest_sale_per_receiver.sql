SELECT receiving_address, timestamp, amount, sending_address
FROM clean_feed
WHERE transaction_type = 'sale'
QUALIFY row_number() OVER (
    PARTITION BY receiving_address ORDER BY timestamp DESC, amount DESC, sending_address
) = 1
