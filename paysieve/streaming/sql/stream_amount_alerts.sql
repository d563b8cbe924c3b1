SELECT timestamp, sending_address, receiving_address, amount, history_max, history_count
FROM clean_feed
JOIN (
    SELECT sending_address, max(amount) AS history_max, count(*) AS history_count
    FROM clean_rows GROUP BY ALL
) USING (sending_address)
WHERE amount > history_max
