SELECT hostname, min(size_kb) AS min_size_kb
FROM storage_volumes
WHERE kind = 'local' AND hostname IS NOT NULL
GROUP BY ALL
