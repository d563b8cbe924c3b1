WITH recent AS (
    SELECT location_region, date_trunc('month', timestamp)::DATE AS month, count(*) AS current_rows,
           histogram(least(greatest(floor(risk_score / 10), 0), 9)::BIGINT) AS bands
    FROM clean_rows GROUP BY ALL
), baseline AS (
    SELECT location_region, count(*) AS baseline_rows,
           histogram(least(greatest(floor(risk_score / 10), 0), 9)::BIGINT) AS bands
    FROM clean_archive GROUP BY ALL
), shares AS (
    SELECT
        location_region, month, current_rows, baseline_rows,
        (coalesce(recent.bands[band], 0) + 1) / (current_rows + 10) AS p,
        (coalesce(baseline.bands[band], 0) + 1) / (baseline_rows + 10) AS q
    FROM (SELECT *, unnest(range(10)) AS band FROM recent) recent
    JOIN baseline USING (location_region)
)
SELECT * EXCLUDE (p, q), sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL
