WITH ranked AS (
    SELECT
        date_trunc('month', timestamp)::DATE AS month,
        location_region,
        count(*) AS txn_count,
        avg(risk_score) AS avg_risk_score,
        row_number() OVER (
            PARTITION BY month ORDER BY round(avg_risk_score, 6) DESC, location_region
        )::INTEGER AS risk_rank
    FROM (FROM clean_rows UNION FROM clean_archive)
    GROUP BY month, location_region
)
SELECT ranked.*, earlier.risk_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.location_region = ranked.location_region
    AND earlier.month = ranked.month - INTERVAL 1 MONTH
