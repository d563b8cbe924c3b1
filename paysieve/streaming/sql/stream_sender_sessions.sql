WITH starts AS (
    SELECT sending_address, timestamp AS first_at
    FROM clean_feed
    QUALIFY coalesce(
        timestamp - INTERVAL 30 MINUTES
            > lag(timestamp) OVER (PARTITION BY sending_address ORDER BY timestamp),
        true
    )
)
SELECT
    starts.sending_address,
    first_at,
    max(timestamp) AS last_at,
    count(*) AS txn_count,
    sum(amount) AS total_amount,
    max(risk_score) AS max_risk_score
FROM clean_feed
ASOF JOIN starts ON clean_feed.sending_address = starts.sending_address AND timestamp >= first_at
GROUP BY ALL
