-- The clean rows of both sources, with the lowest batch that brought a new one.
SELECT *, NULL::INTEGER AS first_batch FROM clean_rows
UNION ALL
SELECT * EXCLUDE (message_id, batch_no, arrived_at), min(batch_no)
FROM (FROM clean_feed EXCEPT FROM clean_rows) NATURAL JOIN usable_feed
GROUP BY ALL
