"""Structured Streaming pipelines and the jobs that run them over stored tables."""
