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
)
SELECT deployment_name, environment, count(*) AS cycle_length,
       min([ancestor_name, ancestor_environment])[1] AS cycle_name,
       min([ancestor_name, ancestor_environment])[2] AS cycle_environment
FROM ancestors
GROUP BY deployment_name, environment
HAVING bool_or(ancestor_name = deployment_name AND ancestor_environment = environment)
