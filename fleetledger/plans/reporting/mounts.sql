SELECT mount_path, permissions, container_name, service_name, volume_name, kind, size_kb
FROM volume_mounts JOIN storage_volumes USING (kind, volume_name)
