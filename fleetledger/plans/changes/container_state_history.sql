WITH changes AS (
    SELECT DISTINCT * FROM container_changes
    WHERE op IN ('create', 'update', 'delete')
      AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL
),
turns AS (
    SELECT * FROM changes
    WHERE op = 'delete' OR state IS NOT NULL
    WINDOW in_order AS (PARTITION BY container_name, service_name ORDER BY changed_at, change_id)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER in_order = 'delete' OR lag(state) OVER in_order != state
)
SELECT change_id, container_name, service_name, state, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY container_name, service_name ORDER BY changed_at, change_id) AS valid_to
FROM turns
QUALIFY op != 'delete'
