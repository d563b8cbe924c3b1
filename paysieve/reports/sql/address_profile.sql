WITH legs AS (
    SELECT sending_address AS address, receiving_address AS other, true AS sent, * FROM clean_rows
    UNION ALL
    SELECT receiving_address, sending_address, false, * FROM clean_rows
), usual AS (
    SELECT sending_address AS address, location_region AS usual_region
    FROM clean_rows
    GROUP BY address, usual_region
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, usual_region) = 1
)
SELECT
    address,
    count(*) FILTER (sent) AS sent_count,
    sum(if(sent, amount, 0)) AS sent_amount,
    count(*) FILTER (NOT sent) AS received_count,
    sum(if(sent, 0, amount)) AS received_amount,
    count(DISTINCT other) FILTER (other <> address) AS counterparties,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    avg(risk_score) FILTER (sent) AS avg_risk_score,
    usual_region
FROM legs LEFT JOIN usual USING (address)
GROUP BY address, usual_region
