SELECT deployment_name, environment, num_services AS stored_count, count(service_name) AS actual_count,
       actual_count - stored_count AS drift,
       (CASE WHEN actual_count BETWEEN 1 AND 32767 THEN actual_count ELSE stored_count END)::SMALLINT AS new_count
FROM deployments LEFT JOIN deployed_services USING (deployment_name, environment)
GROUP BY deployment_name, environment, num_services
