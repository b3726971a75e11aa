"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame, a `Store`, a checkpoint location and a
trigger, and returns the running query. All queries can be stopped and restarted at any time.
"""
