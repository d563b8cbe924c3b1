WITH attempts AS (
    SELECT
        *,
        count(*) FILTER (status = 'success') OVER (
            PARTITION BY dag_name, task_name ORDER BY timestamp, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stretch
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM task_logs)
    WHERE dag_name IS NOT NULL AND task_name IS NOT NULL AND timestamp IS NOT NULL
        AND status IN ('success', 'failed')
)
SELECT
    first(id ORDER BY timestamp, id) AS first_id,
    dag_name,
    task_name,
    min(timestamp) AS failed_at,
    first(message ORDER BY timestamp, id) AS first_message,
    count(*) FILTER (status = 'failed') AS failures,
    max(timestamp) FILTER (status = 'success') AS recovered_at
FROM attempts
GROUP BY dag_name, task_name, stretch
HAVING failures > 0
