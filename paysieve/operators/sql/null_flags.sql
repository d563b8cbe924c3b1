SELECT COLUMNS('(.*)') IS NULL AS '\1_is_null' FROM raw_rows
