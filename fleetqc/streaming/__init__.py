"""Structured Streaming ingest and monitoring of fleet telemetry."""
