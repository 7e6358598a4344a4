WITH RECURSIVE stored(table_name, key) AS (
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
),
named AS (
    SELECT table_name, CASE table_name
        WHEN 'admins' THEN [username]
        WHEN 'developers' THEN [username]
        WHEN 'services' THEN [service_name]
        WHEN 'deployments' THEN [deployment_name, environment]
        WHEN 'deployed_services' THEN [service_name, deployment_name, environment]
        WHEN 'nodes' THEN [hostname]
        WHEN 'containers' THEN [container_name, service_name]
        WHEN 'storage_volumes' THEN [volume_name, kind]
        WHEN 'volume_mounts' THEN [container_name, service_name, kind, volume_name]
        WHEN 'distributed_allocations' THEN [hostname, volume_name]
    END AS key
    FROM (SELECT table_name, unnest(payload) FROM write_requests WHERE op = 'delete')
    INTERSECT FROM stored
),
refused(table_name, key) AS (
    SELECT parent_table, parent FROM links
    WHERE parent_table IN ('admins', 'developers') OR (parent_table = 'nodes' AND table_name = 'containers')
    INTERSECT FROM named
),
removed(table_name, key) AS (
    FROM (FROM named EXCEPT FROM refused)
    UNION
    SELECT l.table_name, l.key FROM removed r JOIN links l ON l.parent_table = r.table_name AND l.parent = r.key
    WHERE l.table_name != 'deployments'
)
SELECT table_name, array_to_string(key, '|') AS row_key,
       EXISTS (FROM named n WHERE n.table_name = r.table_name AND n.key = r.key) AS requested
FROM removed r
