WITH usage AS (
    SELECT hostname,
           (SELECT coalesce(sum(size_kb), 0)::BIGINT FROM storage_volumes v
            WHERE kind = 'local' AND v.hostname = n.hostname) AS local_kb,
           (SELECT coalesce(sum(size_kb), 0)::BIGINT
            FROM storage_volumes JOIN distributed_allocations a USING (volume_name)
            WHERE kind = 'distributed' AND a.hostname = n.hostname) AS distributed_kb
    FROM nodes n
)
SELECT *, local_kb + distributed_kb AS total_kb, rank() OVER (ORDER BY local_kb + distributed_kb DESC) AS usage_rank
FROM usage
