WITH volumes AS (FROM storage_volumes WHERE kind = 'global' AND server_ip IS NOT NULL),
users AS (
    SELECT DISTINCT server_ip, container_name, service_name FROM volumes JOIN volume_mounts USING (kind, volume_name)
)
SELECT server_ip, count(*) AS num_volumes, sum(size_kb)::BIGINT AS total_kb,
       (SELECT count(*) FROM users u WHERE u.server_ip = v.server_ip) AS num_containers,
       (SELECT count(DISTINCT service_name) FROM users u WHERE u.server_ip = v.server_ip) AS num_services
FROM volumes v
GROUP BY server_ip
