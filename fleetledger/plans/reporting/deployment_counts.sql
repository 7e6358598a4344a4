SELECT developer, outcome, count(*) AS num_deployments FROM deployments GROUP BY ALL
