"""Structured Streaming sinks and stateful operators that resume from checkpoints without data loss or duplicates."""
