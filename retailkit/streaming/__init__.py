"""Structured Streaming jobs: file ingestion, continuous upserts and live aggregates."""
