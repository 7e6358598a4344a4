WITH hosted AS (SELECT admin_username, hostname, service_name FROM nodes JOIN containers USING (hostname))
SELECT username AS admin_username,
       (SELECT count(*) FROM nodes n WHERE n.admin_username = username) AS num_nodes,
       (SELECT count(*) FROM nodes n WHERE n.admin_username = username AND state != 'Ready') AS num_not_ready,
       (SELECT count(*) FROM hosted h WHERE h.admin_username = username) AS num_containers,
       (SELECT count(DISTINCT service_name) FROM hosted h WHERE h.admin_username = username) AS num_services,
       (SELECT hostname FROM hosted h WHERE h.admin_username = username
        GROUP BY hostname ORDER BY count(DISTINCT service_name) DESC, hostname LIMIT 1) AS critical_hostname
FROM admins
