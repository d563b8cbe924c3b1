SELECT *
FROM (
    SELECT
        sending_address,
        count(*) OVER last_hour AS peak_count,
        timestamp AS peak_at,
        sum(amount) OVER last_hour AS peak_amount
    FROM clean_rows
    WINDOW last_hour AS (
        PARTITION BY sending_address ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING
    )
)
QUALIFY row_number() OVER (PARTITION BY sending_address ORDER BY peak_count DESC, peak_at) = 1
