"""Monitoring plans built from the operators: warnings, alerts, backfills, sinks."""
