SELECT m.* EXCLUDE (kind), size_kb
FROM volume_mounts m JOIN storage_volumes v USING (kind, volume_name)
WHERE kind = 'local'
