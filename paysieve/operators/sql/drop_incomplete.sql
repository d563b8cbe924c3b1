SELECT *
FROM raw_rows
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(session_duration) AND NOT isnan(risk_score)
