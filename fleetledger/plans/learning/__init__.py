"""Machine learning models trained on inventory data."""
