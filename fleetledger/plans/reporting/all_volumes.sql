SELECT kind, volume_name, size_kb, physical_path,
       CASE WHEN kind = 'local' THEN hostname END AS hostname,
       CASE WHEN kind = 'global' THEN server_ip END AS server_ip,
       CASE WHEN kind = 'local' AND v.hostname IS NOT NULL THEN 1
            WHEN kind = 'distributed'
            THEN (SELECT count(*) FROM distributed_allocations a WHERE a.volume_name = v.volume_name)
            ELSE 0 END AS num_nodes,
       coalesce(mounts, 0) AS num_mounts, coalesce(services, 0) AS num_services
FROM storage_volumes v
LEFT JOIN (
    SELECT kind, volume_name, count(*) AS mounts, count(DISTINCT service_name) AS services
    FROM volume_mounts GROUP BY ALL
) USING (kind, volume_name)
