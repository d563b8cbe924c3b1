SELECT
    concat_ws(
        ',',
        CASE WHEN timestamp IS NULL THEN 'timestamp' END,
        CASE WHEN sending_address IS NULL THEN 'sending_address' END,
        CASE WHEN receiving_address IS NULL THEN 'receiving_address' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN transaction_type IS NULL THEN 'transaction_type' END,
        CASE WHEN location_region IS NULL THEN 'location_region' END,
        CASE WHEN ip_prefix IS NULL THEN 'ip_prefix' END,
        CASE WHEN login_frequency IS NULL THEN 'login_frequency' END,
        CASE WHEN session_duration IS NULL THEN 'session_duration' END,
        CASE WHEN purchase_pattern IS NULL THEN 'purchase_pattern' END,
        CASE WHEN age_group IS NULL THEN 'age_group' END,
        CASE WHEN risk_score IS NULL THEN 'risk_score' END,
        CASE WHEN anomaly IS NULL THEN 'anomaly' END
    ) AS missing_columns,
    count(*) AS row_count,
    count(*) FILTER (anomaly = 'flagged') AS flagged_count
FROM raw_rows
GROUP BY ALL
