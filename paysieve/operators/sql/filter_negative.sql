SELECT * FROM raw_rows WHERE $number(amount) < 0
