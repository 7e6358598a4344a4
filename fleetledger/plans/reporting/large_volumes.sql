SELECT volume_name, size_kb FROM storage_volumes WHERE kind = 'global' AND size_kb >= 1048576
