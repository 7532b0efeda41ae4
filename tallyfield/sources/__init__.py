"""Data sources and sinks: input tables, CSV deliveries, catalog layers and snapshots."""
