WITH removed AS (
    SELECT deployment_name, environment FROM deployments
    INTERSECT
    SELECT payload.deployment_name, payload.environment FROM write_requests
    WHERE op = 'delete' AND table_name = 'deployments'
)
SELECT d.deployment_name, outcome, d.environment, num_services, developer,
       CASE WHEN r.deployment_name IS NULL THEN prev_deployment_name END AS prev_deployment_name,
       CASE WHEN r.deployment_name IS NULL THEN prev_environment END AS prev_environment,
       r.deployment_name IS NOT NULL AS cleared
FROM (FROM deployments ANTI JOIN removed USING (deployment_name, environment)) d
LEFT JOIN removed r ON r.deployment_name = d.prev_deployment_name AND r.environment = d.prev_environment
