SELECT
    transaction_type, location_region, ip_prefix, purchase_pattern, age_group,
    count(*) AS row_count,
    count(*) FILTER (anomaly = 'flagged') AS flagged_count,
    flagged_count / row_count
        / (SELECT nullif(avg((anomaly = 'flagged')::INTEGER), 0) FROM clean_rows) AS lift
FROM clean_rows
GROUP BY CUBE (transaction_type, location_region, ip_prefix, purchase_pattern, age_group)
HAVING coalesce(transaction_type, location_region, ip_prefix, purchase_pattern, age_group) IS NOT NULL
    AND 100 * row_count >= (SELECT count(*) FROM clean_rows)
