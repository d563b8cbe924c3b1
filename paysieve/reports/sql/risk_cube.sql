SELECT
    location_region,
    transaction_type,
    age_group,
    count(*) AS txn_count,
    count(DISTINCT sending_address) AS sender_count,
    sum(amount) AS total_amount,
    avg(risk_score) AS avg_risk_score
FROM clean_rows
GROUP BY CUBE (location_region, transaction_type, age_group)
HAVING txn_count > 0
