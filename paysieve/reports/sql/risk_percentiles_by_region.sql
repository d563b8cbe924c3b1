SELECT
    location_region,
    count(*) AS txn_count,
    quantile_cont(risk_score, 0.5) AS median_risk,
    quantile_cont(risk_score, 0.9) AS p90_risk,
    quantile_cont(risk_score, 0.99) AS p99_risk,
    sum(amount * risk_score) / sum(amount) AS weighted_avg_risk
FROM clean_rows
GROUP BY ALL
