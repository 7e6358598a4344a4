"""Release analytics: contents, ownership, co-deployment and outcomes."""
