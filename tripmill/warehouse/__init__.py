"""Warehouse tables and their write strategies."""
