WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM raw_rows
), cells AS (
    SELECT *, lower(nfc_normalize(trim(spelling, ' '))) AS plain,
           count(*) OVER (PARTITION BY column_name, spelling) AS row_count
    FROM (
        UNPIVOT numbered
        ON transaction_type, location_region, ip_prefix, purchase_pattern, age_group, anomaly
        INTO NAME column_name VALUE spelling
    )
), unified AS (
    SELECT row_no, sending_address, timestamp, column_name, if(
        column_name = 'ip_prefix',
        spelling,
        first(spelling) OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, spelling)
    ) AS value
    FROM cells
), gaps AS (
    FROM (
        SELECT row_no, sending_address, timestamp,
               unnest(['location_region', 'ip_prefix', 'purchase_pattern', 'age_group']) AS column_name
        FROM numbered
    ) ANTI JOIN unified USING (row_no, column_name)
), mended AS (
    SELECT row_no, map(list(column_name), list(value)) AS cell, sum(filled)::INTEGER AS filled
    FROM (
        SELECT row_no, column_name, value, 0 AS filled FROM unified
        UNION ALL
        SELECT gaps.row_no, column_name, first(value ORDER BY unified.timestamp DESC, value), 1
        FROM gaps JOIN unified USING (sending_address, column_name)
        WHERE unified.timestamp <= gaps.timestamp
        GROUP BY ALL
    )
    GROUP BY ALL
), repaired AS (
    SELECT * EXCLUDE (row_no, cell) REPLACE (
        $number(amount) AS amount,
        cell['transaction_type'] AS transaction_type,
        cell['location_region'] AS location_region,
        cell['ip_prefix'] AS ip_prefix,
        cell['purchase_pattern'] AS purchase_pattern,
        cell['age_group'] AS age_group,
        cell['anomaly'] AS anomaly
    )
    FROM numbered JOIN mended USING (row_no)
)
SELECT * EXCLUDE (filled), min(filled) AS filled_cells
FROM repaired
WHERE $passes_cleaning
GROUP BY ALL
