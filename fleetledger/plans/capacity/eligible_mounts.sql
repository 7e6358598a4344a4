SELECT kind, volume_name, container_name, service_name
FROM storage_volumes JOIN containers USING (hostname) WHERE kind = 'local'
UNION ALL
SELECT DISTINCT 'distributed', volume_name, container_name, service_name
FROM distributed_allocations JOIN containers USING (hostname)
