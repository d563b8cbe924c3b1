WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM (
        UNPIVOT raw_rows ON transaction_type, location_region, purchase_pattern, age_group, anomaly
        INTO NAME column_name VALUE spelling
    )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (label ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
WINDOW label AS (PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' '))))
QUALIFY count(*) OVER label > 1
