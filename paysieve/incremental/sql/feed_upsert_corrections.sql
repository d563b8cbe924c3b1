WITH winners AS (
    FROM raw_feed
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, sending_address, receiving_address
        ORDER BY batch_no DESC, arrived_at DESC, message_id DESC
    ) = 1
)
SELECT *, NULL::BIGINT AS message_id
FROM clean_rows ANTI JOIN winners USING (timestamp, sending_address, receiving_address)
UNION ALL
SELECT DISTINCT * EXCLUDE (message_id, batch_no, arrived_at), message_id
FROM usable_feed SEMI JOIN winners USING (message_id)
