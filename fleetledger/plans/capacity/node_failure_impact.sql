WITH running AS (SELECT service_name, hostname FROM containers WHERE state = 'running'),
sole_services AS (SELECT min(hostname) AS hostname FROM running GROUP BY service_name HAVING count(DISTINCT hostname) = 1),
sole_volumes AS (
    SELECT hostname, size_kb FROM storage_volumes WHERE kind = 'local'
    UNION ALL
    SELECT min(a.hostname), size_kb FROM storage_volumes JOIN distributed_allocations a USING (volume_name)
    WHERE kind = 'distributed' GROUP BY volume_name, size_kb HAVING count(*) = 1
)
SELECT hostname, admin_username,
       (SELECT count(DISTINCT service_name) FROM containers c WHERE c.hostname = n.hostname) AS num_services,
       (SELECT count(*) FROM sole_services s WHERE s.hostname = n.hostname) AS num_services_down,
       (SELECT count(*) FROM sole_volumes v WHERE v.hostname = n.hostname) AS num_volumes_lost,
       (SELECT coalesce(sum(size_kb), 0)::BIGINT FROM sole_volumes v WHERE v.hostname = n.hostname) AS lost_kb
FROM nodes n
