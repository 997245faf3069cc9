"""Readers that parse monthly files, lookup files and JSON records into typed DataFrames."""
