-- Who paid whom, and how many times.
SELECT sending_address AS src, receiving_address AS dst, count(*) AS payments
FROM clean_rows
GROUP BY ALL
