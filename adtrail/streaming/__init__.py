"""Structured Streaming versions of the reports, enrichment and profiles."""
