"""Batch jobs. Each reads from a location, applies operators and publishes its tables in one commit."""
