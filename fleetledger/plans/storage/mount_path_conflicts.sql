WITH mounts AS (SELECT *, rtrim(mount_path, '/') AS path FROM volume_mounts)
SELECT container_name, service_name, o.kind AS outer_kind, o.volume_name AS outer_volume,
       i.kind AS inner_kind, i.volume_name AS inner_volume,
       CASE WHEN o.path = i.path THEN 'same' ELSE 'nested' END AS conflict,
       o.mount_path AS outer_path, i.mount_path AS inner_path
FROM mounts o JOIN mounts i USING (container_name, service_name)
WHERE starts_with(i.path, o.path || '/') OR (o.path = i.path AND [o.kind, o.volume_name] < [i.kind, i.volume_name])
