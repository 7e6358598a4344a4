WITH changes AS (
    SELECT DISTINCT * FROM container_changes
    WHERE op IN ('create', 'update', 'delete')
      AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL
)
SELECT c.change_id, c.container_name, c.service_name, c.changed_at AS created_at, min(s.changed_at) AS started_at,
       min(epoch_us(s.changed_at) - epoch_us(c.changed_at)) AS delay_micros
FROM changes c
LEFT JOIN (FROM changes WHERE op = 'update' AND state = 'running') s
       ON s.container_name = c.container_name AND s.service_name = c.service_name
      AND epoch_us(s.changed_at) - epoch_us(c.changed_at) BETWEEN 0 AND 300000000
WHERE c.op = 'create'
GROUP BY ALL
