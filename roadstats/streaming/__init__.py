"""Structured Streaming versions of the cleaning, counting and rule jobs."""
