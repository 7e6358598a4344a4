SELECT container_name, service_name, count(*) AS num_read_only
FROM volume_mounts JOIN storage_volumes USING (kind, volume_name)
WHERE permissions = 'r--'
GROUP BY ALL
