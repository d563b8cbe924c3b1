SELECT amount, $number(amount) AS amount_value FROM raw_rows
