SELECT deployment_name, environment, service_name, outcome
FROM deployed_services JOIN deployments USING (deployment_name, environment)
