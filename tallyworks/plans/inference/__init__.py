"""Interval estimates and hypothesis tests for trip distances using classical, resampling and Bayesian methods."""
