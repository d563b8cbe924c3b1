WITH names AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name
    FROM csv_headers
), cells AS (
    SELECT names.*, nullif(fields[position], '') AS cell
    FROM names LEFT JOIN (FROM csv_fields WHERE line_no > 1) USING (file_id)
), fits AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(cell, '[+-]?\d+') THEN cell END AS digits,
        CASE WHEN regexp_full_match(
            $with_seconds(cell),
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
        ) THEN $with_seconds(cell) END AS iso_text
    FROM cells
)
SELECT
    file_id,
    position,
    column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(digits AS INTEGER)) THEN 'int'
        WHEN count(try_cast(digits AS BIGINT)) THEN 'bigint'
        WHEN count($number(cell)) THEN 'double'
        WHEN count(try_cast(iso_text AS TIMESTAMPTZ)) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_count
FROM fits
GROUP BY file_id, position, column_name
