WITH fences AS (
    SELECT
        location_region,
        transaction_type,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3,
        round(q3 + 3 * (q3 - q1), 2) AS upper_fence
    FROM clean_rows
    GROUP BY location_region, transaction_type
)
SELECT timestamp, sending_address, receiving_address, location_region, transaction_type, amount,
       upper_fence
FROM clean_rows JOIN fences USING (location_region, transaction_type)
WHERE amount > upper_fence
