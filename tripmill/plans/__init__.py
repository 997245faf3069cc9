"""Warehouse ingestion, staging, reporting and maintenance jobs."""
