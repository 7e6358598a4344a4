SELECT * FROM services WHERE num_replicas >= 2
