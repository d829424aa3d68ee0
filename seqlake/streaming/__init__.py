"""Structured Streaming jobs for the request queue, the landing volume and the change feed."""
