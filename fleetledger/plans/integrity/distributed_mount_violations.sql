SELECT container_name, service_name, volume_name, hostname
FROM volume_mounts
JOIN containers USING (container_name, service_name)
ANTI JOIN distributed_allocations USING (hostname, volume_name)
WHERE kind = 'distributed'
