SELECT location_region, raw.size AS raw_rows, coalesce(kept.size, 0) AS clean_rows,
       raw.risk AS raw_avg_risk, kept.risk AS clean_avg_risk
FROM (
    SELECT location_region, count(*) AS size, avg(nullif(risk_score, 'NaN')) AS risk
    FROM raw_rows GROUP BY ALL
) raw
LEFT JOIN (
    SELECT location_region, count(*) AS size, avg(risk_score) AS risk FROM clean_rows GROUP BY ALL
) kept USING (location_region)
