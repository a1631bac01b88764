"""Structured Streaming jobs that keep reports and the fact table current as rows arrive."""
