-- Each CSV file's header and the declared columns that it lacks.
SELECT *, list_filter(declared, lambda name: NOT list_contains(header, name)) AS missing_columns
FROM (
    SELECT
        file_id,
        coalesce(fields, []) AS header,
        ['timestamp', 'sending_address', 'receiving_address', 'amount', 'transaction_type',
         'location_region', 'ip_prefix', 'login_frequency', 'session_duration',
         'purchase_pattern', 'age_group', 'risk_score', 'anomaly'] AS declared
    FROM (SELECT DISTINCT file_id FROM csv_lines)
    LEFT JOIN (FROM csv_fields WHERE line_no = 1) USING (file_id)
)
