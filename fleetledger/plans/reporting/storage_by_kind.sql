SELECT kind, sum(size_kb)::BIGINT AS total_size_kb FROM storage_volumes GROUP BY ALL
