SELECT * FROM deployments WHERE environment = prev_environment
