"""Deployment lineage. Version chains can be of any length, span environments, and contain forks and cycles."""
