WITH payments AS (
    FROM clean_rows WHERE sending_address <> receiving_address
), receipts AS (
    FROM payments
    QUALIFY row_number() OVER (
        PARTITION BY receiving_address, timestamp ORDER BY amount DESC, sending_address
    ) = 1
)
SELECT
    paid.sending_address AS address,
    got.sending_address AS paid_by,
    got.timestamp AS in_at,
    got.amount AS in_amount,
    paid.receiving_address AS paid_to,
    paid.timestamp AS out_at,
    paid.amount AS out_amount,
    paid.amount / got.amount AS forwarded_ratio
FROM payments paid
ASOF JOIN receipts got
    ON paid.sending_address = got.receiving_address AND paid.timestamp > got.timestamp
WHERE got.timestamp >= paid.timestamp - INTERVAL 60 MINUTES
