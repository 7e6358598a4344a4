"""Jobs that modify an inventory. Each leaves its input unchanged and publishes the result as a new version."""
