WITH changes AS (
    SELECT DISTINCT * FROM container_changes
    WHERE op IN ('create', 'update', 'delete')
      AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL
),
deaths AS (
    SELECT *, epoch_us(changed_at)
              - lag(epoch_us(changed_at)) OVER (PARTITION BY container_name, service_name ORDER BY changed_at) AS gap
    FROM changes WHERE op = 'update' AND state = 'dead'
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000)
              OVER (PARTITION BY container_name, service_name ORDER BY changed_at) AS burst
    FROM deaths
)
SELECT container_name, service_name, min(changed_at) AS first_death_at, max(changed_at) AS last_death_at,
       count(*) AS num_deaths
FROM numbered
GROUP BY container_name, service_name, burst
HAVING num_deaths >= 3
