WITH RECURSIVE versions AS (SELECT * FROM deployments WHERE outcome = 'failed'),
links AS (
    SELECT d.deployment_name, d.environment, p.deployment_name AS parent_name, p.environment AS parent_environment
    FROM versions d
    JOIN versions p ON p.deployment_name = d.prev_deployment_name AND p.environment = d.prev_environment
),
ancestors(deployment_name, environment, ancestor_name, ancestor_environment) AS (
    SELECT * FROM links
    UNION
    SELECT a.deployment_name, a.environment, l.parent_name, l.parent_environment
    FROM ancestors a JOIN links l ON l.deployment_name = a.ancestor_name AND l.environment = a.ancestor_environment
),
streaks AS (FROM ancestors UNION SELECT deployment_name, environment, deployment_name, environment FROM versions)
SELECT s.deployment_name, s.environment, count(*) AS streak_length, count(DISTINCT developer) AS num_developers
FROM streaks s JOIN versions v ON v.deployment_name = ancestor_name AND v.environment = ancestor_environment
GROUP BY ALL
