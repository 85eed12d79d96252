"""Distributed operators: strict contiguity in time buckets, sequence matching, membership joins."""
