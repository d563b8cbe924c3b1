SELECT * FROM clean_rows WHERE transaction_type = 'sale'
