"""Streaming jobs: continuous ingest with checkpointed progress."""
