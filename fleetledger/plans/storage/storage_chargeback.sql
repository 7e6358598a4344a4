WITH uses AS (
    SELECT DISTINCT kind, volume_name, size_kb, service_name, developer
    FROM volume_mounts JOIN storage_volumes USING (kind, volume_name) JOIN services USING (service_name)
),
shares AS (
    SELECT *, size_kb / count(*) OVER (PARTITION BY kind, volume_name) AS share,
           row_number() OVER (PARTITION BY kind, volume_name, developer) = 1 AS counts_in_full
    FROM uses
)
SELECT developer, count(*) FILTER (counts_in_full) AS num_volumes,
       sum(size_kb) FILTER (counts_in_full)::BIGINT AS mounted_kb, sum(share) AS charged_kb
FROM shares
GROUP BY developer
