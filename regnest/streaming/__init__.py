"""Structured Streaming versions of the filing, company and document jobs."""
