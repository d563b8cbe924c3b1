-- The quality metrics of the CSV records, taken as text.
SELECT $quality_metrics
FROM (
    SELECT
        13 - list_count([*COLUMNS(*)]) AS null_cells,
        row_number() OVER (PARTITION BY r) AS copy_no,
        $number(amount) AS number,
        amount IS NOT NULL AND coalesce(number < 0 OR isnan(number), true) AS invalid
    FROM (SELECT * EXCLUDE (file_id, line_no) FROM csv_text) r
)
