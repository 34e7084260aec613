"""Streaming ingestion of landed payloads."""
