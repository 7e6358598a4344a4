SELECT hostname, count(DISTINCT service_name) AS num_services FROM containers GROUP BY ALL
