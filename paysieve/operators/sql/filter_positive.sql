SELECT * EXCLUDE (number, null_cells, copy_no, invalid)
FROM checked_rows
WHERE number > 0 AND NOT isnan(number)
