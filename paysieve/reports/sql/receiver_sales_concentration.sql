SELECT
    *,
    row_number() OVER ranking AS position,
    sum(total_amount) OVER ranking / nullif(nullif(sum(total_amount) OVER (), 0), 'Infinity')
        AS cumulative_share
FROM (
    SELECT receiving_address, count(*) AS sale_count, round(sum(amount), 2) AS total_amount
    FROM clean_rows
    WHERE transaction_type = 'sale'
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY total_amount DESC, receiving_address)
