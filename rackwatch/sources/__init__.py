"""Typed readers and validation for the telemetry inputs."""
