SELECT transaction_type, count(*) AS txn_count, avg(risk_score) AS avg_risk_score
FROM clean_rows
GROUP BY ALL
