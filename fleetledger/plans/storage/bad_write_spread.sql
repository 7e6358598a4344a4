WITH RECURSIVE latest AS (
    SELECT * FROM deployments d
    WHERE NOT EXISTS (
        SELECT 1 FROM deployments s
        WHERE s.prev_deployment_name = d.deployment_name AND s.prev_environment = d.environment
    )
),
reached(service_name, hops) USING KEY (service_name) AS (
    SELECT DISTINCT service_name, 0::BIGINT FROM latest JOIN deployed_services USING (deployment_name, environment)
    WHERE environment = 'produzione' AND outcome = 'failed'
    UNION ALL
    SELECT DISTINCT service_name, hops + 1
    FROM (
        SELECT DISTINCT kind, volume_name, hops
        FROM reached JOIN volume_mounts USING (service_name) WHERE permissions[2] = 'w'
    )
    JOIN volume_mounts USING (kind, volume_name)
    WHERE permissions[1] = 'r' AND service_name NOT IN (SELECT service_name FROM recurring.reached)
)
SELECT * FROM reached
