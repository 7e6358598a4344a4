WITH hosts AS (SELECT hostname, count(DISTINCT service_name) AS num_services FROM containers GROUP BY hostname)
SELECT hostname, num_services, admin_username
FROM hosts JOIN nodes USING (hostname)
WHERE num_services = (SELECT max(num_services) FROM hosts)
ORDER BY hostname
