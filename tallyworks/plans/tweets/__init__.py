"""Analyse how timeline sentiment affects a profile's own posts, from tweet ingestion to the contagion dashboard."""
