SELECT container_name, service_name, volume_name, c.hostname AS container_host, v.hostname AS volume_host
FROM volume_mounts
JOIN containers c USING (container_name, service_name)
JOIN storage_volumes v USING (kind, volume_name)
WHERE kind = 'local' AND c.hostname != v.hostname
