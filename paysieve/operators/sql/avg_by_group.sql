SELECT location_region, avg(risk_score) AS avg_risk_score FROM clean_rows GROUP BY ALL
