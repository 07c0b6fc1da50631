"""Structured Streaming forms of the event staging and funnel counts."""
