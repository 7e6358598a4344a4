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
reach AS (SELECT deployment_name, environment, count(*) AS num_ancestors FROM ancestors GROUP BY ALL),
history(deployment_name, environment, ancestor_name, ancestor_environment, num_ancestors, depth) AS (
    SELECT *, 1::BIGINT FROM links JOIN reach USING (deployment_name, environment)
    UNION ALL
    SELECT h.deployment_name, h.environment, l.parent_name, l.parent_environment, num_ancestors, depth + 1
    FROM history h JOIN links l ON l.deployment_name = h.ancestor_name AND l.environment = h.ancestor_environment
    WHERE depth < num_ancestors
)
SELECT h.deployment_name, h.environment, ancestor_name, ancestor_environment, outcome AS ancestor_outcome, depth
FROM history h JOIN deployments a ON a.deployment_name = ancestor_name AND a.environment = ancestor_environment
