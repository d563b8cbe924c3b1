SELECT count(*) AS duplicate_count FROM checked_rows WHERE copy_no > 1
