"""Output sinks for multi-table datasets, CSV, GeoJSON and individually named files."""
