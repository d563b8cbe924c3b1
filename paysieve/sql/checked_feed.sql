-- Each message with its transaction as one value, its null cells, and whether it is invalid.
SELECT
    batch_no,
    row(*COLUMNS(* EXCLUDE (message_id, batch_no, arrived_at, number))) AS content,
    16 - list_count([UNPACK(COLUMNS(* EXCLUDE (number))::VARCHAR)]) AS null_cells,
    amount IS NOT NULL AND coalesce(number < 0 OR isnan(number), true) AS invalid
FROM (SELECT *, $number(amount) AS number FROM raw_feed)
