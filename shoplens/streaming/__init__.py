"""Structured Streaming versions of the cleaning, sales, revenue, graph and document jobs."""
