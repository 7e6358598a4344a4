SELECT container_name, service_name, count(*) AS num_read_only, count(*) AS num_mounts
FROM volume_mounts JOIN storage_volumes USING (kind, volume_name)
GROUP BY ALL
HAVING bool_and(permissions = 'r--')
