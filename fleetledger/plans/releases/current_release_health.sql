WITH latest AS (
    SELECT * FROM deployments d
    WHERE NOT EXISTS (
        SELECT 1 FROM deployments s
        WHERE s.prev_deployment_name = d.deployment_name AND s.prev_environment = d.environment
    )
),
shipped AS (
    SELECT deployment_name, environment, num_replicas,
           (SELECT count(*) FROM containers c WHERE c.service_name = s.service_name AND state = 'running') AS running
    FROM deployed_services JOIN services s USING (service_name)
)
SELECT deployment_name, environment, outcome, count(running) AS num_linked,
       coalesce(sum(num_replicas), 0)::BIGINT AS wanted_replicas, coalesce(sum(running), 0)::BIGINT AS num_running,
       count(*) FILTER (running = 0) AS num_services_down
FROM latest LEFT JOIN shipped USING (deployment_name, environment)
GROUP BY ALL
