SELECT container_name, service_name, count(*) AS num_mounts, count(*) FILTER (permissions = 'r--') AS num_read_only
FROM volume_mounts JOIN storage_volumes USING (kind, volume_name)
GROUP BY ALL
HAVING bool_or(permissions = 'r--') AND bool_or(permissions != 'r--')
