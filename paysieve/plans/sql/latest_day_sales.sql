SELECT timestamp::DATE AS data, amount, receiving_address
FROM (FROM clean_rows QUALIFY timestamp::DATE = max(timestamp::DATE) OVER ())
WHERE transaction_type = 'sale'
ORDER BY timestamp, amount DESC, receiving_address
LIMIT 3
