WITH states AS (
    SELECT
        sending_address,
        timestamp AS valid_from,
        min(struct_pack(location_region, ip_prefix, purchase_pattern, age_group)) AS state
    FROM (FROM clean_rows UNION ALL FROM clean_feed)
    GROUP BY ALL
), starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sending_address ORDER BY valid_from)
)
SELECT
    sending_address,
    row_number() OVER runs AS version_no,
    state.*,
    valid_from,
    lead(valid_from) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY sending_address ORDER BY valid_from)
