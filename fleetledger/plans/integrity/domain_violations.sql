WITH address(pattern) AS (VALUES ('((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.){4}')),
listed(table_name, row_key, column_name, bad_value, allowed) AS (
    SELECT 'nodes', hostname, 'state', state, ['ready', 'down', 'drain'] FROM nodes
    UNION ALL
    SELECT 'containers', container_name || '|' || service_name, 'state', state,
           ['running', 'paused', 'created', 'dead']
    FROM containers
    UNION ALL
    SELECT 'deployments', deployment_name || '|' || environment, 'environment', environment,
           ['sviluppo', 'test', 'produzione']
    FROM deployments
    UNION ALL
    SELECT 'deployments', deployment_name || '|' || environment, 'outcome', outcome, ['success', 'running', 'failed']
    FROM deployments
)
SELECT * EXCLUDE (allowed) FROM listed
WHERE NOT (regexp_full_match(bad_value, '[a-zA-Z]+') AND list_contains(allowed, lower(bad_value)))
UNION ALL
SELECT 'volume_mounts', concat_ws('|', container_name, service_name, kind, volume_name), 'permissions', permissions
FROM volume_mounts WHERE NOT regexp_full_match(permissions, '[r-][w-][x-]')
UNION ALL
SELECT 'nodes', hostname, 'ip_address', ip_address
FROM nodes WHERE NOT regexp_full_match(ip_address || '.', (FROM address))
UNION ALL
SELECT 'storage_volumes', volume_name || '|global', 'server_ip', server_ip
FROM storage_volumes WHERE kind = 'global' AND NOT regexp_full_match(server_ip || '.', (FROM address))
