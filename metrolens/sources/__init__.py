"""Sources and sinks: landed tables, CSV extracts, arrival-feed bodies, stored tables."""
