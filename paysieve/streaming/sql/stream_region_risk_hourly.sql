SELECT
    date_trunc('hour', timestamp) AS hour_start,
    location_region,
    count(*) AS txn_count,
    avg(risk_score) AS avg_risk_score
FROM (
    SELECT DISTINCT * EXCLUDE (message_id, batch_no, arrived_at)
    FROM usable_feed
    WHERE arrived_at <= timestamp + INTERVAL 24 HOURS
)
GROUP BY ALL
