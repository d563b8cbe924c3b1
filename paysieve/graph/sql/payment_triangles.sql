WITH edges AS (FROM payment_edges WHERE src <> dst)
SELECT a.src AS address, count(*) AS circle_count
FROM edges a
JOIN edges b ON b.src = a.dst
JOIN edges c ON c.src = b.dst AND c.dst = a.src
GROUP BY ALL
