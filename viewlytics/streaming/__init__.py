"""Structured Streaming jobs over log files as they arrive in a landing folder.

Spark's file source tracks which files were taken in its checkpoint, so every
job here processes each file exactly once across stops and restarts.  Files
are taken oldest first by modification time.
"""
