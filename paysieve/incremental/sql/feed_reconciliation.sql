WITH unknown AS (FROM clean_feed EXCEPT FROM clean_rows)
SELECT timestamp::DATE AS day, status, count(*) AS row_count, sum(amount) AS total_amount
FROM (
    SELECT *, 'known' AS status FROM (FROM clean_feed INTERSECT FROM clean_rows)
    UNION ALL
    SELECT *, 'changed'
    FROM unknown SEMI JOIN clean_rows USING (timestamp, sending_address, receiving_address)
    UNION ALL
    SELECT *, 'new'
    FROM unknown ANTI JOIN clean_rows USING (timestamp, sending_address, receiving_address)
)
GROUP BY ALL
