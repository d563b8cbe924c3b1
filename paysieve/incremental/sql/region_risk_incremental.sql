SELECT batch_no, location_region, count(*) AS txn_count, avg(risk_score) AS avg_risk_score
FROM (SELECT DISTINCT batch_no FROM txn_feed)
JOIN merged_rows ON first_batch IS NULL OR first_batch <= batch_no
GROUP BY ALL
