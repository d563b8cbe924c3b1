SELECT
    * EXCLUDE (number, null_cells, copy_no, invalid),
    CASE WHEN null_cells > 0 OR isnan(session_duration) OR isnan(risk_score) THEN 'missing_value'
         WHEN number IS NULL OR isnan(number) THEN 'not_numeric'
         WHEN number <= 0 THEN 'not_positive'
         WHEN row_number() OVER equal_rows > 1 THEN 'duplicate' END AS reason
FROM checked_rows
WINDOW equal_rows AS (
    PARTITION BY timestamp, sending_address, receiving_address, number, transaction_type,
        location_region, ip_prefix, login_frequency, session_duration, purchase_pattern,
        age_group, risk_score, anomaly
    ORDER BY amount
)
QUALIFY reason IS NOT NULL
