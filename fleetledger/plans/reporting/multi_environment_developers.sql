SELECT developer, count(DISTINCT environment) AS num_environments
FROM services JOIN deployed_services USING (service_name)
WHERE num_replicas >= 2
GROUP BY developer
HAVING num_environments >= 2
