"""Structured Streaming jobs: log events, hourly counts with late data, file-arrival loading."""
