WITH RECURSIVE links AS (
    SELECT d.deployment_name, d.environment, p.deployment_name AS parent_name, p.environment AS parent_environment
    FROM deployments d
    JOIN deployments p ON p.deployment_name = d.prev_deployment_name AND p.environment = d.prev_environment
),
ancestors(deployment_name, environment, ancestor_name, ancestor_environment) AS (
    SELECT * FROM links
    UNION
    SELECT a.deployment_name, a.environment, l.parent_name, l.parent_environment
    FROM ancestors a JOIN links l ON l.deployment_name = a.ancestor_name AND l.environment = a.ancestor_environment
),
tested AS (
    SELECT a.deployment_name, a.environment, service_name
    FROM ancestors a
    JOIN (FROM deployments JOIN deployed_services USING (deployment_name, environment)) t
      ON t.deployment_name = ancestor_name AND t.environment = ancestor_environment
    WHERE t.environment = 'test' AND t.outcome = 'success'
)
SELECT DISTINCT deployment_name, service_name, developer, outcome
FROM deployments
JOIN deployed_services USING (deployment_name, environment)
ANTI JOIN tested USING (deployment_name, environment, service_name)
WHERE environment = 'produzione'
