WITH RECURSIVE writes AS (
    SELECT DISTINCT kind, volume_name, service_name
    FROM volume_mounts SEMI JOIN services USING (service_name) WHERE permissions[2] = 'w'
),
labels(service_name, group_name) USING KEY (service_name) AS (
    SELECT service_name, service_name FROM services
    UNION ALL
    SELECT w.service_name, min(offered)
    FROM (SELECT kind, volume_name, min(group_name) AS offered FROM labels JOIN writes USING (service_name) GROUP BY ALL)
    JOIN writes w USING (kind, volume_name)
    JOIN recurring.labels known ON known.service_name = w.service_name
    WHERE offered < known.group_name
    GROUP BY w.service_name
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM labels
