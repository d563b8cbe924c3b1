-- The clean records of the CSV files.
SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM csv_typed WHERE $passes_cleaning
