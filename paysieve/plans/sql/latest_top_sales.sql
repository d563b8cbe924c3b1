SELECT timestamp::DATE AS data, amount, receiving_address
FROM (FROM clean_rows QUALIFY timestamp = max(timestamp) OVER ())
WHERE transaction_type = 'sale'
ORDER BY amount DESC, receiving_address
LIMIT 3
