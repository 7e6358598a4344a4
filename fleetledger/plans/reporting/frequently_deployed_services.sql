SELECT service_name, count(*) AS num_deployments FROM deployed_services GROUP BY ALL HAVING count(*) >= 10
