WITH inserts AS (SELECT DISTINCT request_id, table_name, unnest(payload) FROM write_requests WHERE op = 'insert'),
stored(table_name, key) AS (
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
pooled AS (
    SELECT table_name, request_id, CASE table_name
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
    FROM inserts
    UNION ALL SELECT DISTINCT table_name, NULL, key FROM stored
)
SELECT table_name, array_to_string(key, '|') AS row_key, count(*) - count(request_id) AS num_stored,
       count(request_id) AS num_requests, min(request_id) AS first_request_id
FROM pooled
WHERE list_count(key) = len(key)
GROUP BY table_name, key
HAVING count(*) > 1
