WITH images AS (
    SELECT service_name, split_part(image, '@', 1) AS name, regexp_matches(name, ':[^/]*$') AS tagged,
           regexp_replace(name, ':[^/:]*$', '') AS repository,
           CASE WHEN tagged THEN string_split(name, ':')[-1] ELSE 'latest' END AS tag
    FROM services
)
SELECT repository, tag, count(DISTINCT service_name) AS num_services, count(container_name) AS num_containers,
       count(DISTINCT hostname) AS num_nodes, count(*) OVER (PARTITION BY repository) AS num_tags
FROM images LEFT JOIN containers USING (service_name)
GROUP BY repository, tag
