WITH cells AS (
    -- The extra row of nulls counts for nothing, but lists the columns of an empty table.
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_rows UNION ALL BY NAME SELECT NULL AS amount)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT
        column_name,
        cell,
        count(cell) AS occurrences,
        column_name IN ('login_frequency', 'session_duration', 'risk_score') AS is_number,
        CASE WHEN NOT is_number AND column_name <> 'timestamp' THEN cell END AS text,
        CASE WHEN is_number THEN nullif(cell::DOUBLE, 'NaN') END AS number
    FROM cells
    GROUP BY column_name, cell
)
SELECT
    column_name,
    count(cell) AS distinct_count,
    max(occurrences) AS top_count,
    first(text ORDER BY occurrences DESC, text) AS top_value,
    max(length(text))::INTEGER AS max_length,
    min(number) AS min_number,
    max(number) AS max_number
FROM counted
GROUP BY column_name
