SELECT developer,
       sign(sum(num_services)) * ((200 * abs(sum(num_services)) + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS avg_services
FROM deployments
GROUP BY developer
