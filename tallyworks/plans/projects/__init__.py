"""Flattened tables and rankings built from nested development project documents."""
