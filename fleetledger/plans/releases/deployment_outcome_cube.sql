SELECT ['both', 'environment', 'seniority', 'total'][grouping(environment, seniority) + 1] AS grouped_by,
       environment, seniority, count(*) AS num_deployments,
       count(*) FILTER (outcome = 'failed') AS num_failed, count(*) FILTER (outcome = 'success') AS num_succeeded,
       num_failed / nullif(num_failed + num_succeeded, 0) AS failure_rate, avg(num_services) AS avg_services
FROM deployments JOIN developers ON username = developer
GROUP BY CUBE (environment, seniority)
HAVING count(*) > 0
