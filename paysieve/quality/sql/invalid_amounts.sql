SELECT
    amount,
    CASE WHEN number IS NULL THEN 'not_numeric'
         WHEN isnan(number) THEN 'nan'
         WHEN number < 0 THEN 'negative'
         ELSE 'zero' END AS problem,
    count(*) AS row_count,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM checked_rows
WHERE invalid OR number = 0
GROUP BY ALL
