WITH daily AS (SELECT timestamp::DATE AS day, $quality_metrics FROM checked_rows GROUP BY day)
SELECT
    *,
    (
        SELECT 100 * sum(earlier.valid_records) / sum(earlier.total_records)
        FROM daily earlier
        WHERE earlier.day BETWEEN daily.day - 7 AND daily.day - 1
    ) AS prior_week_percentage
FROM daily
