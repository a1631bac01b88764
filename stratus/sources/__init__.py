"""Readers of stored tables, saved service answers, staged CSV files and the remote service."""
