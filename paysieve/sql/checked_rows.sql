-- Each raw row with its amount as a number, its null cells, and its place among its copies.
SELECT *, amount IS NOT NULL AND coalesce(number < 0 OR isnan(number), true) AS invalid
FROM (
    SELECT
        *,
        $number(amount) AS number,
        13 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS null_cells,
        row_number() OVER (PARTITION BY r) AS copy_no
    FROM raw_rows r
)
