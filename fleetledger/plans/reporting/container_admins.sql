SELECT container_name, service_name, hostname, admin_username FROM containers JOIN nodes USING (hostname)
