WITH access AS (SELECT *, permissions[1] = 'r' AS reads, permissions[2] = 'w' AS writes FROM volume_mounts)
SELECT kind, volume_name, count(DISTINCT service_name) FILTER (writes) AS num_writer_services,
       count(*) FILTER (writes) AS num_writer_mounts,
       count(DISTINCT service_name) FILTER (reads OR writes) - num_writer_services AS num_reader_services
FROM access
GROUP BY kind, volume_name
HAVING num_writer_services >= 2
