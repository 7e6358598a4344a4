SELECT * FROM (
    SELECT volume_name, size_kb,
           (SELECT count(*) FROM distributed_allocations a WHERE a.volume_name = v.volume_name) AS num_copies,
           (SELECT count(*) FROM distributed_allocations a JOIN nodes USING (hostname)
            WHERE a.volume_name = v.volume_name AND state = 'Ready') AS num_ready_copies,
           (SELECT count(DISTINCT service_name) FROM volume_mounts m
            WHERE m.kind = v.kind AND m.volume_name = v.volume_name) AS num_services
    FROM storage_volumes v WHERE kind = 'distributed'
)
WHERE num_ready_copies < 2
