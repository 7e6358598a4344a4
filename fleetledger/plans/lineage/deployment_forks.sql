SELECT s.prev_deployment_name AS deployment_name, s.prev_environment AS environment,
       count(*) AS num_successors, count(p.outcome) > 0 AS is_stored
FROM deployments s
LEFT JOIN deployments p ON p.deployment_name = s.prev_deployment_name AND p.environment = s.prev_environment
WHERE s.prev_deployment_name IS NOT NULL AND s.prev_environment IS NOT NULL
GROUP BY s.prev_deployment_name, s.prev_environment
HAVING count(*) > 1
