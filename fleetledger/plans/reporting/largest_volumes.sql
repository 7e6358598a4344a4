SELECT kind, volume_name, size_kb FROM storage_volumes WHERE size_kb = (SELECT max(size_kb) FROM storage_volumes)
