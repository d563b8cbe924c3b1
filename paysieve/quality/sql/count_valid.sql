SELECT count(*) AS valid_records FROM checked_rows WHERE copy_no = 1 AND null_cells = 0 AND NOT invalid
