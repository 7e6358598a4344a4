WITH RECURSIVE labels(hostname, group_name) USING KEY (hostname) AS (
    SELECT hostname, hostname FROM nodes
    UNION ALL
    SELECT a.hostname, min(offered)
    FROM (
        SELECT volume_name, min(group_name) AS offered
        FROM labels JOIN distributed_allocations USING (hostname) GROUP BY ALL
    )
    JOIN distributed_allocations a USING (volume_name)
    JOIN recurring.labels known ON known.hostname = a.hostname
    WHERE offered < known.group_name
    GROUP BY a.hostname
),
totals AS (
    SELECT group_name, count(DISTINCT hostname) AS group_size, count(DISTINCT volume_name) AS group_volumes
    FROM labels LEFT JOIN distributed_allocations USING (hostname) GROUP BY ALL
)
SELECT * FROM labels JOIN totals USING (group_name)
