"""Structured Streaming jobs: continuous ingest, running counts and demand alerts."""
