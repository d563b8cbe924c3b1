SELECT
    location_region,
    day,
    count(*) FILTER (timestamp::DATE = day) AS txn_count,
    avg(risk_score) FILTER (timestamp::DATE = day) AS avg_risk_score,
    count(*) AS txn_count_7d,
    avg(risk_score) AS avg_risk_7d
FROM (SELECT *, timestamp::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS day FROM clean_rows)
GROUP BY location_region, day
HAVING txn_count > 0
