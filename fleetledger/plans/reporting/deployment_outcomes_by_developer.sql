SELECT developer, num_deployments,
       ((200 * total + num_deployments) // (2 * num_deployments))::DOUBLE / 100 AS avg_services
FROM (
    SELECT developer, count(*) AS num_deployments, sum(num_services) AS total
    FROM deployments
    WHERE outcome = 'failed' AND developer IN (SELECT username FROM developers WHERE seniority = 'senior')
    GROUP BY developer
)
WHERE total > 2 * num_deployments
ORDER BY num_deployments DESC, total DESC
