"""Structured Streaming jobs over the detail-page fetch log.

``fetch_stream`` holds the transformations and the idempotent per-batch table;
``jobs`` starts continuous queries or runs them over everything available now.
"""
