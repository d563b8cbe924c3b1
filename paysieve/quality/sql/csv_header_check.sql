SELECT
    file_id,
    missing_columns = [] AS accepted,
    missing_columns,
    list_filter(header, lambda name: NOT list_contains(declared, name)) AS extra_columns,
    count(line) AS record_count,
    count(line) FILTER (len(fields) <> len(header)) AS ragged_count
FROM csv_headers LEFT JOIN (FROM csv_fields WHERE line_no > 1) USING (file_id)
GROUP BY ALL
