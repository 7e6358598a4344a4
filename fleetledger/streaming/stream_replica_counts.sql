WITH changes AS (
    SELECT DISTINCT * FROM container_changes
    WHERE op IN ('create', 'update', 'delete')
      AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL
),
net AS (SELECT container_name, service_name, last(op ORDER BY changed_at, change_id) AS last_op FROM changes GROUP BY ALL),
existing AS (
    SELECT service_name FROM net FULL JOIN containers USING (container_name, service_name)
    WHERE last_op IS DISTINCT FROM 'delete'
),
counted AS (
    SELECT *, (SELECT count(*) FROM containers c WHERE c.service_name = s.service_name) AS num_before,
           (SELECT count(*) FROM existing e WHERE e.service_name = s.service_name) AS num_after
    FROM services s
)
SELECT service_name, num_before, num_after, num_replicas + num_after - num_before AS replica_counter FROM counted
