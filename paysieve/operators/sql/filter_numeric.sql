SELECT * FROM raw_rows WHERE $number(amount) IS NOT NULL
