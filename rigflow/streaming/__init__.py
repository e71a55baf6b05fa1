"""Continuous versions of the ingest and feature jobs on Structured Streaming."""
