-- The records of accepted files, with the declared columns as text.
SELECT
    file_id,
    line_no,
    nullif(fields[list_position(header, 'timestamp')], '') AS timestamp,
    nullif(fields[list_position(header, 'sending_address')], '') AS sending_address,
    nullif(fields[list_position(header, 'receiving_address')], '') AS receiving_address,
    nullif(fields[list_position(header, 'amount')], '') AS amount,
    nullif(fields[list_position(header, 'transaction_type')], '') AS transaction_type,
    nullif(fields[list_position(header, 'location_region')], '') AS location_region,
    nullif(fields[list_position(header, 'ip_prefix')], '') AS ip_prefix,
    nullif(fields[list_position(header, 'login_frequency')], '') AS login_frequency,
    nullif(fields[list_position(header, 'session_duration')], '') AS session_duration,
    nullif(fields[list_position(header, 'purchase_pattern')], '') AS purchase_pattern,
    nullif(fields[list_position(header, 'age_group')], '') AS age_group,
    nullif(fields[list_position(header, 'risk_score')], '') AS risk_score,
    nullif(fields[list_position(header, 'anomaly')], '') AS anomaly
FROM csv_fields JOIN csv_headers USING (file_id)
WHERE line_no > 1 AND missing_columns = []
