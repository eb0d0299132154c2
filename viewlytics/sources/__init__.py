"""Readers of the log feed and of stored tables."""
