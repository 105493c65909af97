"""Time series analysis of demand based on login events."""
