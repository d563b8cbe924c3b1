SELECT
    timestamp::DATE AS day,
    count(*) FILTER (first_batch IS NULL) AS rows_before,
    count(*) AS rows_after,
    sum(amount) AS total_amount,
    rows_after > rows_before AS touched
FROM merged_rows
GROUP BY day
