SELECT 'deployments' AS table_name, 'no_service' AS rule, deployment_name || '|' || environment AS row_key
FROM deployments ANTI JOIN deployed_services USING (deployment_name, environment)
UNION ALL
SELECT 'services', 'no_container', service_name FROM services ANTI JOIN containers USING (service_name)
UNION ALL
SELECT 'storage_volumes', 'no_allocation', volume_name || '|' || kind
FROM storage_volumes ANTI JOIN distributed_allocations USING (volume_name)
WHERE kind = 'distributed'
