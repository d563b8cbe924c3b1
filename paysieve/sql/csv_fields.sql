-- Each non-blank CSV line with its unquoted fields.
SELECT
    *,
    list_transform(
        regexp_extract_all(
            ',' || if(line_no = 1, ltrim(line, chr(65279)), line), ',("(?:[^"]|"")*"|[^,]*)', 1
        ),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM csv_lines
WHERE trim(line, ' ') <> ''
