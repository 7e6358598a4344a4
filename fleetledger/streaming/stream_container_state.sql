WITH changes AS (
    SELECT DISTINCT * FROM container_changes
    WHERE op IN ('create', 'update', 'delete')
      AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL
),
net AS (
    SELECT container_name, service_name,
           last(op ORDER BY changed_at, change_id) AS last_op,
           last(change_id ORDER BY changed_at, change_id) AS last_change_id,
           last(state ORDER BY changed_at, change_id) FILTER (op != 'delete' AND state IS NOT NULL) AS state,
           last(hostname ORDER BY changed_at, change_id) FILTER (op != 'delete' AND hostname IS NOT NULL) AS hostname
    FROM changes GROUP BY ALL
)
SELECT container_name, service_name, coalesce(n.state, c.state) AS state,
       coalesce(n.hostname, c.hostname) AS hostname, last_change_id
FROM net n FULL JOIN containers c USING (container_name, service_name)
WHERE last_op IS DISTINCT FROM 'delete'
