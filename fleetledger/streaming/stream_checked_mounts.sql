WITH inserts AS (SELECT DISTINCT request_id, table_name, unnest(payload) FROM write_requests WHERE op = 'insert'),
judged AS (
    SELECT request_id, container_name, service_name, kind, volume_name, CASE
        WHEN (kind IN ('local', 'global', 'distributed')
              AND regexp_full_match(container_name, '(?s).{0,64} *')
              AND regexp_full_match(service_name, '(?s).{0,64} *')
              AND regexp_full_match(volume_name, '(?s).{0,64} *')
              AND regexp_full_match(mount_path, '(?s).{0,255} *')
              AND regexp_full_match(permissions, '(?s).{0,3} *')) IS NOT TRUE THEN 'invalid'
        WHEN c.hostname IS NULL THEN 'unknown_container'
        WHEN v.size_kb IS NULL THEN 'unknown_volume'
        WHEN kind = 'local' AND v.hostname IS DISTINCT FROM c.hostname THEN 'misplaced'
        WHEN kind = 'distributed' AND NOT EXISTS (
            FROM distributed_allocations a WHERE a.hostname = c.hostname AND a.volume_name = r.volume_name
        ) THEN 'misplaced'
    END AS fault
    FROM inserts r
    LEFT JOIN containers c USING (container_name, service_name)
    LEFT JOIN storage_volumes v USING (kind, volume_name)
    WHERE table_name = 'volume_mounts'
)
SELECT request_id, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN m.mount_path IS NOT NULL THEN 'duplicate'
    WHEN request_id > min(request_id) OVER (PARTITION BY container_name, service_name, kind, volume_name, fault)
    THEN 'duplicate'
    ELSE 'accepted' END AS verdict
FROM judged LEFT JOIN volume_mounts m USING (container_name, service_name, kind, volume_name)
