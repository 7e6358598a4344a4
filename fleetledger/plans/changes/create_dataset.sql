SELECT 'admins' AS table_name, count(*) AS num_rows FROM admins
UNION ALL SELECT 'developers', count(*) FROM developers
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'deployments', count(*) FROM deployments
UNION ALL SELECT 'deployed_services', count(*) FROM deployed_services
UNION ALL SELECT 'nodes', count(*) FROM nodes
UNION ALL SELECT 'containers', count(*) FROM containers
UNION ALL SELECT 'distributed_allocations', count(*) FROM distributed_allocations
UNION ALL
SELECT unnest([k || '_volumes', k || '_mounts']),
       unnest([(SELECT count(*) FROM storage_volumes WHERE kind = k), (SELECT count(*) FROM volume_mounts WHERE kind = k)])
FROM (VALUES ('local'), ('global'), ('distributed')) kinds(k)
