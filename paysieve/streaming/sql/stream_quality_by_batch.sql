SELECT batch_no, $quality_metrics
FROM (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY batch_no) AS copy_no FROM checked_feed
)
GROUP BY batch_no
