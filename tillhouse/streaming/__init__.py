"""Structured Streaming jobs that update stored tables using the same operators as the batch jobs."""
