"""House price analysis: descriptive statistics, regression models and diagnostics."""
