"""Structured Streaming jobs: continuous loading, published feeds and materialized views."""
