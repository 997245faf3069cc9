"""Reports on staged trips: revenue, zones, fares, fleet size and near duplicates."""
