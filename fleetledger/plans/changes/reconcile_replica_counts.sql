SELECT service_name, num_replicas AS stored_count, count(container_name) AS actual_count,
       actual_count - stored_count AS drift,
       (CASE WHEN actual_count BETWEEN 1 AND 32767 THEN actual_count ELSE stored_count END)::SMALLINT AS new_count
FROM services LEFT JOIN containers USING (service_name)
GROUP BY service_name, num_replicas
