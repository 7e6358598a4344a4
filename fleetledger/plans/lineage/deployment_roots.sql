WITH RECURSIVE rooted(deployment_name, environment, root_name, root_environment, depth) AS (
    SELECT deployment_name, environment, deployment_name, environment, 0::BIGINT
    FROM deployments d
    WHERE NOT EXISTS (
        FROM deployments p WHERE p.deployment_name = d.prev_deployment_name AND p.environment = d.prev_environment
    )
    UNION ALL
    SELECT d.deployment_name, d.environment, root_name, root_environment, depth + 1
    FROM rooted r JOIN deployments d ON d.prev_deployment_name = r.deployment_name AND d.prev_environment = r.environment
)
SELECT deployment_name, environment, root_name, root_environment, depth,
       NOT EXISTS (
           FROM deployments s WHERE s.prev_deployment_name = d.deployment_name AND s.prev_environment = d.environment
       ) AS is_latest
FROM deployments d LEFT JOIN rooted USING (deployment_name, environment)
