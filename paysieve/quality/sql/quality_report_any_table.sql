WITH cells AS (
    SELECT 'txn_archive' AS table_name, amount, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM txn_archive
    UNION ALL SELECT 'events', value, [UNPACK(COLUMNS(*)::VARCHAR)] FROM events
    UNION ALL SELECT 'orders', o_totalprice, [UNPACK(COLUMNS(*)::VARCHAR)] FROM orders
    UNION ALL SELECT 'lineitem', l_extendedprice, [UNPACK(COLUMNS(*)::VARCHAR)] FROM lineitem
)
SELECT table_name, $quality_metrics
FROM (VALUES ('txn_archive'), ('events'), ('orders'), ('lineitem')) names (table_name)
LEFT JOIN (
    SELECT
        table_name,
        len(cells) - list_count(cells) AS null_cells,
        row_number() OVER (PARTITION BY table_name, cells) AS copy_no,
        coalesce(amount < 0 OR isnan(amount), false) AS invalid
    FROM cells
) USING (table_name)
GROUP BY table_name
