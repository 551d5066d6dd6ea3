"""DataFrame operators and estimators for regression experiments."""
