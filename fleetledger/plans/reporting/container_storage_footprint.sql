SELECT container_name, service_name, sum(size_kb)::BIGINT AS total_size_kb, min(size_kb) AS min_size_kb
FROM volume_mounts JOIN storage_volumes USING (kind, volume_name)
GROUP BY ALL
ORDER BY total_size_kb, min_size_kb
