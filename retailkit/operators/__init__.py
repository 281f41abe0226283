"""Reusable DataFrame operators: document flattening, latest-per-key, ordered upserts, top-k."""
