SELECT column_name, null_count, 100 * null_count / nullif(total, 0) AS null_percentage
FROM (
    UNPIVOT (SELECT count(*) AS total, count(*) - count(COLUMNS(*)) FROM raw_rows)
    ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE null_count
)
