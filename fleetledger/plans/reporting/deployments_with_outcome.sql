SELECT * FROM deployments WHERE outcome = 'failed' AND environment = 'produzione'
