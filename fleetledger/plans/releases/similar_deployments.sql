WITH shipped AS (
    SELECT *, count(*) OVER (PARTITION BY deployment_name, environment) AS size
    FROM (SELECT DISTINCT * FROM deployed_services)
    QUALIFY size >= 3
)
SELECT environment, a.deployment_name AS deployment_a, b.deployment_name AS deployment_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM shipped a JOIN shipped b USING (service_name, environment)
WHERE a.deployment_name < b.deployment_name
GROUP BY environment, deployment_a, deployment_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
