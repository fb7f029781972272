"""Structured Streaming jobs: review uploads and catalogue dump files as they land."""
