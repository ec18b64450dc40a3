"""Ingest text files from upstream systems into typed tables."""
