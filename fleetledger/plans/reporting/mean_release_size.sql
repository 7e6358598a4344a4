SELECT environment, avg(num_services) AS avg_services FROM deployments GROUP BY ALL
