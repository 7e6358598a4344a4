WITH mounts AS (SELECT * FROM volume_mounts JOIN storage_volumes USING (kind, volume_name)),
hosts AS (SELECT hostname, count(DISTINCT service_name) AS num_services FROM containers GROUP BY hostname)
SELECT 'multi_environment_developers' AS report, developer AS field_1,
       count(DISTINCT environment)::VARCHAR AS field_2, NULL::VARCHAR AS field_3, NULL::VARCHAR AS field_4
FROM services JOIN deployed_services USING (service_name)
WHERE num_replicas >= 2 GROUP BY developer HAVING count(DISTINCT environment) >= 2
UNION ALL
SELECT 'deployment_outcomes_by_developer', developer, count(*)::VARCHAR,
       printf('%.2f', ((200 * sum(num_services) + count(*)) // (2 * count(*)))::DOUBLE / 100), NULL
FROM deployments JOIN developers ON username = developer
WHERE outcome = 'failed' AND seniority = 'senior' GROUP BY developer HAVING sum(num_services) > 2 * count(*)
UNION ALL
SELECT 'container_storage_footprint', container_name, service_name, sum(size_kb)::VARCHAR, min(size_kb)::VARCHAR
FROM mounts GROUP BY container_name, service_name
UNION ALL
SELECT 'read_only_containers', container_name, service_name, count(*)::VARCHAR, count(*)::VARCHAR
FROM mounts GROUP BY container_name, service_name HAVING bool_and(permissions = 'r--')
UNION ALL
SELECT 'critical_nodes', hostname, num_services::VARCHAR, admin_username, NULL
FROM hosts JOIN nodes USING (hostname) WHERE num_services = (SELECT max(num_services) FROM hosts)
