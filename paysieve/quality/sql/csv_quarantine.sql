WITH failures AS (
    SELECT
        file_id,
        line_no,
        CASE
            WHEN raw.timestamp IS NOT NULL AND typed.timestamp IS NULL THEN 'timestamp'
            WHEN raw.amount IS NOT NULL AND typed.amount IS NULL THEN 'amount'
            WHEN raw.login_frequency IS NOT NULL AND typed.login_frequency IS NULL
                THEN 'login_frequency'
            WHEN raw.session_duration IS NOT NULL AND typed.session_duration IS NULL
                THEN 'session_duration'
            WHEN raw.risk_score IS NOT NULL AND typed.risk_score IS NULL THEN 'risk_score'
        END AS failure
    FROM csv_text raw JOIN csv_typed typed USING (file_id, line_no)
)
SELECT
    file_id,
    line_no,
    CASE WHEN missing_columns <> [] THEN 'refused_file'
         WHEN len(fields) <> len(header) THEN 'field_count'
         WHEN failure IS NOT NULL THEN 'bad_value' END AS reason,
    CASE WHEN reason = 'bad_value' THEN failure END AS bad_column,
    line
FROM csv_fields JOIN csv_headers USING (file_id) LEFT JOIN failures USING (file_id, line_no)
WHERE line_no > 1 AND reason IS NOT NULL
