"""Structured Streaming ingestion of profiles and monitoring of training logs."""
