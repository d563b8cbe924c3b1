SELECT *, round(sum(received - sent) OVER (PARTITION BY address ORDER BY day), 2) AS balance
FROM (
    SELECT address, timestamp::DATE AS day, sum(received) AS received, sum(sent) AS sent
    FROM (
        SELECT receiving_address AS address, timestamp, amount AS received, 0 AS sent FROM clean_rows
        UNION ALL
        SELECT sending_address, timestamp, 0, amount FROM clean_rows
    )
    GROUP BY ALL
)
