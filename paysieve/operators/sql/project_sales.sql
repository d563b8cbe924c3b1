SELECT timestamp::DATE AS data, amount, receiving_address
FROM clean_rows
WHERE transaction_type = 'sale'
