"""Persisted sketches and samples for answering queries without rescanning the trip data."""
