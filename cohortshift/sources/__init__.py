"""Readers with explicit schemas, and sinks that overwrite only their own partitions."""
