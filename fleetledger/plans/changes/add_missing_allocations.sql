SELECT c.hostname, volume_name, size_kb, count(*) AS num_mounts
FROM volume_mounts m
JOIN containers c USING (container_name, service_name)
JOIN storage_volumes USING (kind, volume_name)
WHERE kind = 'distributed'
  AND c.hostname IN (SELECT hostname FROM nodes)
  AND NOT EXISTS (FROM distributed_allocations a WHERE a.hostname = c.hostname AND a.volume_name = m.volume_name)
GROUP BY ALL
