"""Machine learning models of sessions and traffic, each evaluated on held-out data."""
