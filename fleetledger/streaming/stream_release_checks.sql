WITH inserts AS (
    SELECT DISTINCT request_id, batch_id, table_name, unnest(payload) FROM write_requests WHERE op = 'insert'
),
counted AS (
    SELECT request_id, deployment_name, environment,
           CASE WHEN regexp_full_match(num_services, ' *[+-]?[0-9]+ *') THEN TRY_CAST(num_services AS SMALLINT) END
               AS declared,
           (SELECT count(DISTINCT l.service_name) FROM inserts l
            WHERE l.table_name = 'deployed_services' AND l.batch_id = d.batch_id
              AND l.deployment_name = d.deployment_name AND l.environment = d.environment) AS num_linked
    FROM inserts d WHERE table_name = 'deployments'
)
SELECT *, CASE WHEN num_linked = 0 THEN 'empty' WHEN declared = num_linked THEN 'ok' ELSE 'miscounted' END AS status
FROM counted
