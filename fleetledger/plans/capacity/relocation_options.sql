WITH displaced AS (
    SELECT container_name, service_name, hostname FROM containers
    WHERE hostname IN (SELECT hostname FROM nodes WHERE state IN ('Down', 'Drain'))
),
ready AS (
    SELECT hostname, (SELECT count(*) FROM containers c WHERE c.hostname = n.hostname) AS load
    FROM nodes n WHERE state = 'Ready'
),
needs AS (
    SELECT *, count(*) OVER (PARTITION BY container_name, service_name) AS num_needs
    FROM volume_mounts WHERE kind IN ('local', 'distributed')
),
locations AS (
    SELECT kind, volume_name, hostname FROM storage_volumes WHERE kind = 'local'
    UNION SELECT 'distributed', volume_name, hostname FROM distributed_allocations
),
candidates AS (
    SELECT container_name, service_name, hostname, load
    FROM needs JOIN locations USING (kind, volume_name) JOIN ready USING (hostname)
    GROUP BY container_name, service_name, hostname, load, num_needs HAVING count(*) = num_needs
)
SELECT d.*, count(c.hostname) AS num_candidates, first(c.hostname ORDER BY load, c.hostname) AS best_hostname
FROM (FROM displaced SEMI JOIN needs USING (container_name, service_name)) d
LEFT JOIN candidates c USING (container_name, service_name)
GROUP BY ALL
UNION ALL
SELECT *, (SELECT count(*) FROM ready), (SELECT first(hostname ORDER BY load, hostname) FROM ready)
FROM displaced ANTI JOIN needs USING (container_name, service_name)
