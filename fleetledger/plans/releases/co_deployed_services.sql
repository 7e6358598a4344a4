WITH shipped AS (
    SELECT *, count(*) OVER (PARTITION BY service_name) AS deployments FROM (SELECT DISTINCT * FROM deployed_services)
)
SELECT a.service_name AS service_a, b.service_name AS service_b, count(*) AS num_together,
       a.deployments AS num_a, b.deployments AS num_b, num_together / (num_a + num_b - num_together) AS coupling
FROM shipped a JOIN shipped b USING (deployment_name, environment)
WHERE a.service_name < b.service_name
GROUP BY service_a, service_b, num_a, num_b
HAVING num_together >= 3
