WITH stored(table_name, key) AS (
    SELECT 'admins', [username] FROM admins
    UNION ALL SELECT 'developers', [username] FROM developers
    UNION ALL SELECT 'services', [service_name] FROM services
    UNION ALL SELECT 'deployments', [deployment_name, environment] FROM deployments
    UNION ALL SELECT 'deployed_services', [service_name, deployment_name, environment] FROM deployed_services
    UNION ALL SELECT 'nodes', [hostname] FROM nodes
    UNION ALL SELECT 'containers', [container_name, service_name] FROM containers
    UNION ALL SELECT 'storage_volumes', [volume_name, kind] FROM storage_volumes
    UNION ALL SELECT 'volume_mounts', [container_name, service_name, kind, volume_name] FROM volume_mounts
    UNION ALL SELECT 'distributed_allocations', [hostname, volume_name] FROM distributed_allocations
),
links(table_name, key, parent_table, parent) AS (
    SELECT 'services', [service_name], 'developers', [developer] FROM services
    UNION ALL SELECT 'nodes', [hostname], 'admins', [admin_username] FROM nodes
    UNION ALL SELECT 'storage_volumes', [volume_name, kind], 'nodes', [hostname] FROM storage_volumes WHERE kind = 'local'
    UNION ALL
    SELECT 'deployments', [deployment_name, environment],
           unnest(['developers', 'deployments']), unnest([[developer], [prev_deployment_name, prev_environment]])
    FROM deployments
    UNION ALL
    SELECT 'deployed_services', [service_name, deployment_name, environment],
           unnest(['services', 'deployments']), unnest([[service_name], [deployment_name, environment]])
    FROM deployed_services
    UNION ALL
    SELECT 'containers', [container_name, service_name],
           unnest(['services', 'nodes']), unnest([[service_name], [hostname]])
    FROM containers
    UNION ALL
    SELECT 'volume_mounts', [container_name, service_name, kind, volume_name],
           unnest(['containers', 'storage_volumes']), unnest([[container_name, service_name], [volume_name, kind]])
    FROM volume_mounts
    UNION ALL
    SELECT 'distributed_allocations', [hostname, volume_name],
           unnest(['nodes', 'storage_volumes']), unnest([[hostname], [volume_name, 'distributed']])
    FROM distributed_allocations
)
SELECT table_name, array_to_string(key, '|') AS row_key, parent_table, array_to_string(parent, '|') AS parent_key
FROM (SELECT DISTINCT * FROM links) l
WHERE list_count(parent) = len(parent)
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.table_name = l.parent_table AND s.key = l.parent)
