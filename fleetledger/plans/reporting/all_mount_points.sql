SELECT * EXCLUDE (kind) FROM volume_mounts WHERE kind IN ('local', 'global', 'distributed')
