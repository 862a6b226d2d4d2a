"""Readers for the raw tables and stored archive responses, and the sinks jobs write to."""
