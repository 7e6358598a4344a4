WITH healthy AS (
    SELECT * FROM containers WHERE state = 'running' AND hostname IN (SELECT hostname FROM nodes WHERE state = 'Ready')
)
SELECT service_name, developer, num_replicas, count(hostname) AS num_healthy,
       count(DISTINCT hostname) AS num_healthy_nodes,
       CASE WHEN num_healthy = 0 THEN 'down' WHEN num_healthy < num_replicas THEN 'degraded'
            WHEN num_healthy_nodes = 1 THEN 'single_node' ELSE 'ok' END AS status
FROM services LEFT JOIN healthy USING (service_name)
GROUP BY service_name, developer, num_replicas
