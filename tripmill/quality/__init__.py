"""Data quality checks and audits for stored trip data."""
