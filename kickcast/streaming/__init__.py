"""Structured Streaming jobs that incrementally update stored tables as results, files and forecasts arrive."""
