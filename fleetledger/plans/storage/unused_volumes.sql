WITH running_mounts AS (FROM volume_mounts JOIN containers USING (container_name, service_name) WHERE state = 'running')
SELECT kind, volume_name,
       CASE WHEN EXISTS (FROM volume_mounts m WHERE m.kind = v.kind AND m.volume_name = v.volume_name)
            THEN 'idle' ELSE 'unmounted' END AS reason,
       size_kb * CASE WHEN kind = 'distributed'
                      THEN (SELECT count(*) FROM distributed_allocations a WHERE a.volume_name = v.volume_name)
                      ELSE 1 END AS reclaimable_kb
FROM storage_volumes v ANTI JOIN running_mounts USING (kind, volume_name)
