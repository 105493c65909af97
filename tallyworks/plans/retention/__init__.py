"""Retention analysis and prediction for a sign-up cohort of riders."""
