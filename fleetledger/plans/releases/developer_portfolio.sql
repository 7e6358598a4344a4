SELECT username AS developer, seniority,
       (SELECT count(*) FROM services s WHERE s.developer = username) AS num_services,
       (SELECT count(*) FROM services s JOIN containers USING (service_name) WHERE s.developer = username)
           AS num_containers,
       (SELECT count(*) FROM deployments d WHERE d.developer = username) AS num_deployments,
       (SELECT count(*) FROM deployments d WHERE d.developer = username AND outcome = 'failed') AS num_failed,
       (SELECT count(DISTINCT service_name)
        FROM deployments d
        JOIN deployed_services USING (deployment_name, environment)
        JOIN services s USING (service_name)
        WHERE d.developer = username AND s.developer != d.developer) AS num_foreign_services
FROM developers
