SELECT
    location_region,
    least(greatest(floor(risk_score / 10), 0), 9)::INTEGER AS risk_band,
    count(*) FILTER (anomaly = 'normal') AS normal_count,
    count(*) FILTER (anomaly = 'watch') AS watch_count,
    count(*) FILTER (anomaly = 'flagged') AS flagged_count,
    count(*) - normal_count - watch_count - flagged_count AS other_count,
    flagged_count / count(*) AS flagged_share
FROM clean_rows
GROUP BY location_region, risk_band
