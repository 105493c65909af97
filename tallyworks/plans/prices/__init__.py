"""Daily stock prices parsed from stored price API responses."""
