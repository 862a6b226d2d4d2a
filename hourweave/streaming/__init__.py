"""Structured Streaming versions of the jobs whose inputs keep arriving."""
