"""Readers and writers for tables, raw files, message topics and result tables that support upserts."""
