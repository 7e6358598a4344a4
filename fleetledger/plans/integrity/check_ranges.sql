WITH inserts AS (SELECT DISTINCT request_id, table_name, unnest(payload) FROM write_requests WHERE op = 'insert'),
numbers(request_id, table_name, column_name, bad_value, lowest) AS (
    SELECT request_id, table_name, 'num_replicas', num_replicas, -32768 FROM inserts WHERE table_name = 'services'
    UNION ALL
    SELECT request_id, table_name, 'num_services', num_services, -32768 FROM inserts WHERE table_name = 'deployments'
    UNION ALL
    SELECT request_id, table_name, 'size_kb', size_kb, -2147483648 FROM inserts WHERE table_name = 'storage_volumes'
)
SELECT * EXCLUDE (lowest) FROM numbers
WHERE regexp_full_match(bad_value, ' *[+-]?[0-9]+ *') AND TRY_CAST(bad_value AS BIGINT) BETWEEN lowest AND 0
UNION ALL
SELECT request_id, table_name, 'kind', kind FROM inserts
WHERE table_name IN ('storage_volumes', 'volume_mounts') AND kind NOT IN ('local', 'global', 'distributed')
