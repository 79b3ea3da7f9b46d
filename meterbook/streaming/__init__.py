"""Continuous import of landed export files with Structured Streaming."""
