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
),
compared AS (
    SELECT container_name, service_name, c.state AS old_state, c.hostname AS old_hostname,
           c.state IS NOT NULL AS was_stored, last_op != 'delete' AS remains,
           CASE WHEN remains THEN coalesce(n.state, c.state) END AS new_state,
           CASE WHEN remains THEN coalesce(n.hostname, c.hostname) END AS new_hostname
    FROM net n LEFT JOIN containers c USING (container_name, service_name)
)
SELECT container_name, service_name,
       CASE WHEN NOT was_stored THEN 'inserted' WHEN remains THEN 'updated' ELSE 'deleted' END AS effect,
       old_state, old_hostname, new_state, new_hostname
FROM compared
WHERE was_stored != remains OR old_state != new_state OR old_hostname != new_hostname
