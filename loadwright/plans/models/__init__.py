"""Machine learning models trained on the loaded tables."""
