"""Statistical and machine-learning models, fitted by distributed aggregation."""
