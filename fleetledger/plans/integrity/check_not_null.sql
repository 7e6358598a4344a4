WITH inserts AS (SELECT DISTINCT request_id, table_name, unnest(payload) FROM write_requests WHERE op = 'insert'),
table_columns(table_name, names) AS (VALUES
    ('admins', 'username password_hash'),
    ('developers', 'username password_hash seniority'),
    ('services', 'service_name image num_replicas developer'),
    ('deployments', 'deployment_name outcome environment num_services developer prev_deployment_name prev_environment'),
    ('deployed_services', 'service_name deployment_name environment'),
    ('nodes', 'hostname ip_address state os admin_username'),
    ('containers', 'container_name state hostname service_name'),
    ('storage_volumes', 'volume_name kind size_kb physical_path hostname server_ip'),
    ('volume_mounts', 'container_name service_name kind volume_name mount_path permissions'),
    ('distributed_allocations', 'hostname volume_name')
),
cells AS (
    SELECT request_id, table_name, column_name, sent
    FROM (SELECT kind AS row_kind, * FROM inserts)
    UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE (request_id, table_name, row_kind))))
    JOIN table_columns USING (table_name)
    WHERE list_contains(string_split(names, ' '), column_name)
      AND CASE WHEN table_name = 'storage_volumes' AND column_name = 'hostname' THEN row_kind = 'local'
               WHEN column_name = 'server_ip' THEN row_kind = 'global'
               ELSE true END
)
SELECT request_id, table_name, column_name FROM cells WHERE sent IS NULL AND NOT starts_with(column_name, 'prev_')
