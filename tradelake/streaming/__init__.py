"""Incremental loading of daily drops with Structured Streaming."""
