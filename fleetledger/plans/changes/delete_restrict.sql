WITH deletes AS (SELECT table_name, payload.username, payload.hostname FROM write_requests WHERE op = 'delete'),
named(table_name, row_key) AS (
    SELECT table_name, username FROM deletes JOIN developers USING (username) WHERE table_name = 'developers'
    UNION SELECT table_name, username FROM deletes JOIN admins USING (username) WHERE table_name = 'admins'
    UNION SELECT table_name, hostname FROM deletes JOIN nodes USING (hostname) WHERE table_name = 'nodes'
),
children(table_name, row_key, child_table, child_key) AS (
    SELECT 'developers', developer, 'services', service_name FROM services
    UNION ALL SELECT 'developers', developer, 'deployments', deployment_name || '|' || environment FROM deployments
    UNION ALL SELECT 'admins', admin_username, 'nodes', hostname FROM nodes
    UNION ALL SELECT 'nodes', hostname, 'containers', container_name || '|' || service_name FROM containers
)
SELECT * FROM named JOIN children USING (table_name, row_key)
