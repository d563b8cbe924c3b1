SELECT
    sending_address,
    lag(location_region) OVER sightings AS from_region,
    lag(timestamp) OVER sightings AS from_at,
    location_region AS to_region,
    timestamp AS to_at
FROM (SELECT DISTINCT sending_address, timestamp, location_region FROM clean_rows)
WINDOW sightings AS (PARTITION BY sending_address ORDER BY timestamp, location_region)
QUALIFY from_region <> to_region AND from_at >= to_at - INTERVAL 60 MINUTES
