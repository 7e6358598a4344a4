WITH drained AS (
    SELECT hostname, (SELECT count(*) FROM containers c WHERE c.hostname = n.hostname) AS num_containers
    FROM nodes n WHERE state = 'Drain'
),
gone AS (SELECT hostname FROM drained WHERE num_containers = 0),
lost_volumes AS (FROM storage_volumes SEMI JOIN gone USING (hostname) WHERE kind = 'local'),
lost_copies AS (FROM distributed_allocations SEMI JOIN gone USING (hostname)),
kept_copies AS (FROM distributed_allocations ANTI JOIN gone USING (hostname))
SELECT hostname, num_containers, num_containers = 0 AS removed,
       (SELECT count(*) FROM lost_volumes v WHERE v.hostname = d.hostname) AS num_local_volumes,
       (SELECT count(*) FROM lost_volumes v JOIN volume_mounts USING (kind, volume_name)
        WHERE v.hostname = d.hostname) AS num_mounts,
       (SELECT count(*) FROM lost_copies a WHERE a.hostname = d.hostname) AS num_allocations,
       (SELECT count(*) FROM lost_copies a ANTI JOIN kept_copies USING (volume_name)
        WHERE a.hostname = d.hostname) AS num_stranded
FROM drained d
