SELECT * FROM services ORDER BY num_replicas DESC, service_name
