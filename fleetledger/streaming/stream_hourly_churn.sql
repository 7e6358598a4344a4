WITH changes AS (
    SELECT DISTINCT * FROM container_changes
    WHERE op IN ('create', 'update', 'delete')
      AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL
)
SELECT service_name, to_timestamp(floor(epoch_us(changed_at) / 3600000000) * 3600) AS hour_start,
       count(*) AS num_changes,
       count(*) FILTER (op = 'create') AS num_created,
       count(*) FILTER (op = 'delete') AS num_deleted,
       count(*) FILTER (op = 'update' AND state = 'dead') AS num_died,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 600000000) AS num_late
FROM changes
GROUP BY ALL
