WITH linked AS (
    SELECT d.* FROM deployments d
    JOIN deployments p ON p.deployment_name = d.prev_deployment_name AND p.environment = d.prev_environment
),
own AS (
    SELECT deployment_name, environment, service_name
    FROM linked JOIN deployed_services USING (deployment_name, environment)
),
inherited AS (
    SELECT d.deployment_name, d.environment, service_name
    FROM linked d
    JOIN deployed_services s ON s.deployment_name = d.prev_deployment_name AND s.environment = d.prev_environment
)
SELECT *, 'added' AS effect FROM (FROM own EXCEPT FROM inherited)
UNION ALL
SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM own)
