"""Whole jobs: catalogue loads, the report dashboard, review uploads."""
