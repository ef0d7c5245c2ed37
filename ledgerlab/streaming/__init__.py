"""Structured Streaming versions of the reports, validation, review and scoring jobs."""
