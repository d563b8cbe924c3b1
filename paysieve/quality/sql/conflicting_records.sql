SELECT
    timestamp,
    sending_address,
    receiving_address,
    count(*) AS versions,
    list_where(
        ['amount', 'transaction_type', 'location_region', 'ip_prefix', 'login_frequency',
         'session_duration', 'purchase_pattern', 'age_group', 'risk_score', 'anomaly'],
        [UNPACK(count(DISTINCT COLUMNS(* EXCLUDE (timestamp, sending_address, receiving_address))) > 1)]
    ) AS differing_columns
FROM clean_rows
GROUP BY timestamp, sending_address, receiving_address
HAVING versions > 1
