"""Streaming forms of the monitoring jobs (Structured Streaming, event time)."""
