SELECT DISTINCT change_id, changed_at, container_name, service_name, hostname,
       CASE WHEN n.state IS NULL THEN 'unknown_node' ELSE 'not_ready' END AS reason,
       n.state AS node_state, admin_username
FROM container_changes c LEFT JOIN nodes n USING (hostname)
WHERE op IN ('create', 'update') AND c.state IN ('created', 'running') AND hostname IS NOT NULL
  AND n.state IS DISTINCT FROM 'Ready'
